"""Versions and copies in the landing table.

A posting is re-crawled under the same posting_id with a later crawled_at, and
whole files are sometimes loaded twice, so the table holds exact copies too.
Rows equal in (posting_id, crawled_at) are copies of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.functions import calendar as cal


def distinct_postings(df: DataFrame) -> DataFrame:
    """One row per distinct row (all columns equal, NULLs equal).

    A hash aggregate on the whole row: map-side de-duplication first, then one
    shuffle; no sort.
    """
    return df.distinct()


def latest_versions(df: DataFrame, columns=None, with_versions: bool = False) -> DataFrame:
    """One row per posting_id: its version with the greatest crawled_at.

    ``columns`` prunes what is carried through the shuffle. A row_number of 1
    lets Spark keep only each task's latest row per key before shuffling
    (window group limit). ``with_versions`` adds the number of distinct
    crawled_at values.
    """
    cols = list(df.columns if columns is None else dict.fromkeys(["posting_id", "crawled_at", *columns]))
    by_post = Window.partitionBy("posting_id")
    latest_first = by_post.orderBy(F.desc("crawled_at"))
    out = df.select(*cols)
    if with_versions:
        out = out.withColumn("versions", F.size(F.collect_set("crawled_at").over(by_post)).cast("bigint"))
    return (out.withColumn("_rn", F.row_number().over(latest_first))
            .where(F.col("_rn") == 1).drop("_rn"))


def posting_lifetimes(df: DataFrame) -> DataFrame:
    return (
        df.groupBy("posting_id")
        .agg(F.min("crawled_at").alias("first_crawled_at"), F.max("crawled_at").alias("last_crawled_at"),
             F.count_distinct("crawled_at").alias("versions"), F.count(F.lit(1)).alias("loaded_rows"))
        .withColumn("days_listed", cal.whole_days_between("last_crawled_at", "first_crawled_at"))
    )


def salary_changes(versions: DataFrame) -> DataFrame:
    """Consecutive versions of a posting whose bucket arrays differ.

    ``versions`` holds one row per (posting_id, crawled_at) with salary_buckets.
    """
    w = Window.partitionBy("posting_id").orderBy("crawled_at")
    return (
        versions.select("posting_id", F.col("crawled_at").alias("to_crawled_at"),
                        F.col("salary_buckets").alias("new_buckets"),
                        F.lag("crawled_at").over(w).alias("from_crawled_at"),
                        F.lag("salary_buckets").over(w).alias("old_buckets"))
        .where(F.col("from_crawled_at").isNotNull() & (F.col("old_buckets") != F.col("new_buckets")))
        .select("posting_id", "from_crawled_at", "to_crawled_at", "old_buckets", "new_buckets")
    )


def late_arrivals(df: DataFrame, late_hours: float = 48.0) -> DataFrame:
    delay = cal.hours_between("ingested_at", "crawled_at")
    return (
        df.select(cal.utc_date("ingested_at").alias("day"), delay.alias("_delay"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("arrived"),
             F.sum(F.when(F.col("_delay") > late_hours, 1).otherwise(0)).cast("bigint").alias("late"),
             F.max("_delay").cast("double").alias("max_delay_hours"))
    )
