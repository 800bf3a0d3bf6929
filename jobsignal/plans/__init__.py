"""Queries over the landing tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` and returns a DataFrame; none collects data. They are the
units a scheduler runs and the benchmarks time.
"""
