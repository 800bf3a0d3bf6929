"""JSON Lines folders: one JSON object per row, one row per line, UTF-8.

A second write of the same run replaces the first, so any reader of the folder
finds one copy. A folder that others wrote to is left alone, unless the result
is to supersede theirs; ``read_json_lines`` then finds it. NULL fields are left out of an object and
read back as NULL; empty arrays stay []; timestamps are written in UTC with
microseconds, so a read-back under the same schema returns the rows unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsignal.sinks.versions import read_target, write_target

JSON_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_json_lines(df: DataFrame, path: str, supersede: bool = False) -> None:
    """Write the folder, replacing what this run wrote there before, or superseding whatever it holds."""
    folder, mode = write_target(df.sparkSession, path, supersede)
    df.write.mode(mode).options(**JSON_OPTIONS).json(folder)


def read_json_lines(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).options(**JSON_OPTIONS).option("multiLine", False).json(read_target(spark, path))
