"""Salary stages as DataFrame operators.

postings -> NFKC benefits -> mentions -> dollar / dong amounts -> intervals ->
buckets. ``salary_buckets`` keeps the whole chain inside each row (array
functions, no shuffle, no posting key needed); the other operators expose the
intermediate stages as exploded tables built from the same expressions, for
review and reporting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.config import DEFAULT_SALARY, SalarySettings
from jobsignal.functions import salary as S
from jobsignal.functions.text import nfkc
from jobsignal.operators.rows import inline_elements

KEY = ("posting_id", "crawled_at")
MENTION_COLUMNS = ("pattern", "seq", "mention")


def normalise_text(df: DataFrame, column="benefits", alias="benefits_nfkc", keep=KEY) -> DataFrame:
    """NFKC form of a text column; NULL stays NULL, nothing trimmed or re-cased."""
    return df.select(*keep, nfkc(column).alias(alias))


def salary_mentions(df: DataFrame, column="benefits", keep=KEY) -> DataFrame:
    """One row per match of each salary pattern in the NFKC text.

    seq is the 0-based order of the match within its pattern and row.
    """
    text = F.coalesce(nfkc(column), F.lit(""))
    staged = df.select(*keep, text.alias("_salary_text"))
    return inline_elements(staged, S.mention_structs(F.col("_salary_text")), "mention", keep=keep)


def salary_usd_amounts(mentions: DataFrame, settings: SalarySettings = DEFAULT_SALARY) -> DataFrame:
    """Dollar mentions with usd and their value in whole millions of dong."""
    cols = mentions.columns
    return (
        mentions.withColumn("usd", S.usd_amount(F.col("mention")))
        .where(F.col("usd").isNotNull())
        .select(*cols, "usd", S.dollars_to_millions(F.col("usd"), settings).alias("vnd_millions"))
    )


def salary_vnd_amounts(mentions: DataFrame) -> DataFrame:
    """Mentions that are not dollars, with their value by the dong rule (may be NULL)."""
    return (
        mentions.where(S.usd_amount(F.col("mention")).isNull())
        .withColumn("vnd_millions", S.dong_millions(F.col("mention")))
    )


def salary_intervals(mentions: DataFrame, settings: SalarySettings = DEFAULT_SALARY) -> DataFrame:
    """Each mention classed as usd, vnd_point, vnd_range or unparsed, with bounds."""
    cols = mentions.columns
    return (
        mentions.withColumn("_iv", S.interval_column(F.col("mention"), settings))
        .select(*cols, "_iv.kind", "_iv.low", "_iv.high")
    )


def salary_point_buckets(intervals: DataFrame, settings: SalarySettings = DEFAULT_SALARY,
                         keep=KEY + MENTION_COLUMNS) -> DataFrame:
    """Single amounts (usd and vnd_point) with their bucket."""
    return (
        intervals.where(F.col("kind").isin(S.KIND_USD, S.KIND_POINT))
        .select(*keep, F.col("low").alias("amount"),
                S.point_bucket(F.col("low"), settings).alias("bucket"))
    )


def salary_range_buckets(intervals: DataFrame, settings: SalarySettings = DEFAULT_SALARY,
                         keep=KEY + MENTION_COLUMNS) -> DataFrame:
    """Ranges with every bucket they touch, both ends included."""
    return (
        intervals.where(F.col("kind") == S.KIND_RANGE)
        .select(*keep, "low", "high",
                S.range_buckets(F.col("low"), F.col("high"), settings).alias("buckets"))
    )


def salary_buckets(df: DataFrame, column="benefits", keep=KEY,
                   settings: SalarySettings = DEFAULT_SALARY, alias="salary_buckets") -> DataFrame:
    """One row per input row with its sorted set of salary buckets."""
    staged = df.select(*keep, nfkc(column).alias("_salary_text"))
    return staged.select(*keep, S.salary_buckets(F.col("_salary_text"), settings).alias(alias))


def unparsed_salary_mentions(intervals: DataFrame) -> DataFrame:
    """Distinct unreadable mentions with occurrences, postings and patterns.

    Aggregated in two levels so map-side combining bounds what a frequent
    mention sends through the shuffle.
    """
    unparsed = intervals.where(F.col("kind") == S.KIND_UNPARSED)
    per_posting = unparsed.groupBy("mention", "posting_id", "crawled_at").agg(
        F.count(F.lit(1)).alias("_n"), F.collect_set("pattern").alias("_p"))
    return per_posting.groupBy("mention").agg(
        F.sum("_n").alias("occurrences"),
        F.count(F.lit(1)).alias("postings"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_p")))).alias("patterns"),
    )


def salary_kind_counts(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy("pattern", "kind").agg(F.count(F.lit(1)).alias("mentions"))
