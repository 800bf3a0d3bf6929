"""Row generators and filters that keep expensive columns computed once.

Two optimizer rules would otherwise evaluate the tagger or the salary parser
twice. For a plain ``explode`` or ``inline``, Catalyst infers a filter
``size(array) > 0``; and any filter on a computed column is pushed below the
projection that computes it by substituting the whole expression. The filter
then runs the tagger once more, before the projection runs it again. The
outer generators infer no filter, and a condition evaluated as the output of
a generator cannot be pushed below it, so these helpers keep every expensive
expression in the single projection that names it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def explode_elements(df: DataFrame, column, alias: str, keep=()) -> DataFrame:
    """One row per non-NULL element of an array column; empty arrays give none."""
    return (df.select(*keep, F.explode_outer(_col(column)).alias(alias))
            .where(F.col(alias).isNotNull()))


def inline_elements(df: DataFrame, column, not_null: str, keep=()) -> DataFrame:
    """One row per struct element of an array column, fields as columns.

    ``not_null`` names a field that every real element fills.
    """
    return df.select(*keep, F.inline_outer(_col(column))).where(F.col(not_null).isNotNull())


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows where a condition on computed columns holds."""
    flag = "_keep_row"
    return (df.select("*", F.explode_outer(F.when(condition, F.array(F.lit(True)))).alias(flag))
            .where(F.col(flag).isNotNull()).drop(flag))
