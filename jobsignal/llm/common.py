"""Helpers shared by the training-text operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsignal.session import job_folder
from jobsignal.sources.tables import table_path

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = ASCII_UPPER.lower()


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def column(name: str) -> Column:
    """A column by its exact name, whatever characters it holds."""
    return F.col("`" + name.replace("`", "``") + "`")


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_or_empty(name: str) -> Column:
    return F.coalesce(column(name).cast("string"), F.lit(""))


def id_key(value: Column) -> Column:
    """An id as text that is never NULL, so that ids join and group with plain equality."""
    return F.coalesce(F.concat(F.lit("="), value.cast("string")), F.lit(""))


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    This cuts the lineage at a table every executor can reach, so work above
    it survives lost executors and is not repeated by later consumers.
    """
    spark = df.sparkSession
    path = job_folder(spark, f"text/{name}", fresh=True)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_computed(df: DataFrame, text_col: str, name: str, kind: T.DataType, compute) -> DataFrame:
    """``df`` plus a column that ``compute`` gives for each batch of texts (an Arrow array of strings).

    Columns are numbered on the way, so any column name will do.
    """
    place = df.columns.index(text_col)
    numbered = df.toDF(*[f"c{i}" for i in range(len(df.columns))])

    def add(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, compute(batch.column(place))], names=[*batch.schema.names, "added"])

    schema = T.StructType([*numbered.schema.fields, T.StructField("added", kind)])
    return numbered.mapInArrow(add, schema).toDF(*df.columns, name)
