"""Merge tables write in proportion to the batch and stay few layers."""

from pyspark.sql import functions as F

from jobsignal.sinks.layers import LayeredTable
from jobsignal.sinks.versions import folder_bytes, newest_versions


def _highest(rows):
    return rows.groupBy("id").agg(F.max("n").alias("n"), F.first("text").alias("text"))


def _rows(spark, start, end, n):
    return spark.range(start, end).select("id", F.lit(n).alias("n"), F.sha2(F.col("id").cast("string"), 512).alias("text"))


def test_small_batches_leave_the_large_layer_alone(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path / "t"), _highest)
    table.merge(_rows(spark, 0, 50_000, 1))
    large = table.layers()
    written = set(newest_versions(spark, table.path))
    expected = {i: 1 for i in range(50_000)}
    for n in range(2, 7):
        table.merge(_rows(spark, 40 * n, 40 * n + 60, n))
        expected |= dict.fromkeys(range(40 * n, 40 * n + 60), n)
        assert table.layers()[-1:] == large and len(table.layers()) <= 4
    new = set(newest_versions(spark, table.path)) - written
    assert sum(folder_bytes(spark, folder) for folder in new) < folder_bytes(spark, large[0]) / 10
    assert {r.id: r.n for r in table.read().collect()} == expected
    table.compact()
    assert len(table.layers()) == 1 and {r.id: r.n for r in table.read().collect()} == expected


def test_a_merge_that_grows_past_the_table_takes_it_in(spark, tmp_path):
    table = LayeredTable(spark, str(tmp_path / "t"), _highest)
    table.merge(_rows(spark, 0, 10, 5))
    table.merge(_rows(spark, 0, 2_000, 1))
    assert len(table.layers()) == 1
    assert {r.id: r.n for r in table.read().collect()} == {i: 5 if i < 10 else 1 for i in range(2_000)}
