"""Employer-level summaries.

Employers are keyed by their trimmed, lower-cased name, which merges the
variants one staffing agency appears under. That agency alone posts about a
tenth of all rows, so every aggregation here first reduces to (employer,
posting) or (employer, skill) with map-side combining before the employer-level
shuffle; no step gathers an employer's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.functions import calendar as cal
from jobsignal.functions.text import company_key
from jobsignal.operators.rows import explode_elements


def with_company_key(df: DataFrame) -> DataFrame:
    return df.withColumn("company_key", company_key("company")).where(F.col("company_key").isNotNull())


def company_posting_counts(df: DataFrame, top: int = 20) -> DataFrame:
    """Top employers by distinct posting_id, ties by key; rank 1..top."""
    per_key = (
        with_company_key(df.select("company", "posting_id"))
        .select("company_key", "posting_id").distinct()
        .groupBy("company_key").agg(F.count(F.lit(1)).alias("postings"))
    )
    order = Window.orderBy(F.desc("postings"), F.asc("company_key"))
    return (per_key.orderBy(F.desc("postings"), F.asc("company_key")).limit(top)
            .select(F.row_number().over(order).cast("int").alias("rank"), "company_key", "postings"))


def company_skill_profile(current_skills: DataFrame, top: int = 3) -> DataFrame:
    """Each employer's ``top`` skills among its current postings.

    Counts are per (employer, skill), at most employers x vocabulary rows, so
    the ranking window partitions by employer over those counts, never over
    postings.
    """
    counts = (
        explode_elements(with_company_key(current_skills), "skills", "skill", keep=["company_key"])
        .groupBy("company_key", "skill").agg(F.count(F.lit(1)).alias("postings"))
    )
    order = Window.partitionBy("company_key").orderBy(F.desc("postings"), F.asc("skill"))
    return (counts.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= top).select("company_key", "rank", "skill", "postings"))


def company_salary_summary(current_buckets: DataFrame) -> DataFrame:
    """Per employer: current postings, those with a salary, lowest and highest bucket."""
    has_salary = F.size("salary_buckets") > 0
    return (
        with_company_key(current_buckets)
        .groupBy("company_key")
        .agg(F.count(F.lit(1)).alias("postings"),
             F.sum(F.when(has_salary, 1).otherwise(0)).cast("bigint").alias("with_salary"),
             F.min(F.when(has_salary, F.array_min("salary_buckets"))).cast("int").alias("min_bucket"),
             F.max(F.when(has_salary, F.array_max("salary_buckets"))).cast("int").alias("max_bucket"))
    )


def approx_distinct_companies_per_skill(skills: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct employers per skill (HyperLogLog++, mergeable partials).

    At rsd 0.01 an error of 5% is five standard deviations; small counts are
    exact in the sketch's sparse mode.
    """
    return (
        explode_elements(with_company_key(skills), "skills", "skill", keep=["company_key"])
        .groupBy("skill").agg(F.approx_count_distinct("company_key", rsd).cast("double").alias("companies"))
    )


def employer_monthly_postings(df: DataFrame) -> DataFrame:
    """Distinct postings per employer and crawl month, with the change from the
    calendar month before (0 when the employer had none that month).

    Reduced to distinct (employer, month, posting) first, so the agency that
    posts a tenth of all rows is combined map-side like everyone else.
    """
    keyed = with_company_key(df.select("company", "posting_id", "crawled_at"))
    monthly = (keyed.select("company_key", cal.month_start("crawled_at").alias("month"), "posting_id").distinct()
               .groupBy("company_key", "month").agg(F.count(F.lit(1)).alias("postings")))
    by_key = Window.partitionBy("company_key").orderBy("month")
    prev = F.when(F.lag("month").over(by_key) == F.add_months("month", -1), F.lag("postings").over(by_key))
    return (monthly.select("company_key", "month", "postings",
                           F.coalesce(prev, F.lit(0).cast("bigint")).alias("prev_postings"))
            .withColumn("change", F.col("postings") - F.col("prev_postings")))
