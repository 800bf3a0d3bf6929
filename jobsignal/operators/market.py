"""How the job market moves: employers behind the demand, pay per term, reach of skills.

All inputs are extracted rows (keys plus short arrays), never posting texts.
Counts per employer are taken first, with map-side combining, so one agency
behind a tenth of all postings is a handful of rows when categories or skills
are summed up. Exact medians run over salary buckets, which have a few
distinct values however many postings there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.functions import calendar as cal
from jobsignal.functions.text import company_key
from jobsignal.operators import taxonomy as tax
from jobsignal.operators.companies import with_company_key
from jobsignal.operators.demand import ordered_pairs
from jobsignal.operators.rows import explode_elements, inline_elements


def _most(count: str, name: str) -> Column:
    """The ``name`` with the largest ``count``, ties going to the smallest name."""
    return F.min(F.struct((-F.col(count)).alias("n"), F.col(name).alias("name"))).getField("name")


def category_employer_concentration(current_skills: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per skill category: postings, employers, the largest employer and its share, and the sum of squared shares."""
    categories = tax.categories_of(F.col("skills"), tax.category_map(taxonomy))
    per_employer = (explode_elements(with_company_key(current_skills), categories, "category", keep=["company_key"])
                    .groupBy("category", "company_key").agg(F.count(F.lit(1)).alias("n")))
    n = F.col("n").cast("double")
    return (per_employer.groupBy("category")
            .agg(F.sum("n").alias("postings"), F.count(F.lit(1)).alias("employers"), _most("n", "company_key").alias("top_employer"),
                 F.max(n).alias("_top"), F.sum(n * n).alias("_squares"))
            .select("category", "postings", "employers", "top_employer", (F.col("_top") / F.col("postings")).alias("top_share"),
                    (F.col("_squares") / F.col("postings") / F.col("postings")).alias("concentration")))


def crawl_volume_alerts(df: DataFrame, days: int = 28, low_share: float = 0.5) -> DataFrame:
    """Postings crawled on each calendar day beside the median of the ``days`` before it.

    Days without a crawl count as 0. The windows span one row per calendar day.
    """
    crawled = (df.select("posting_id", "crawled_at").distinct()
               .groupBy(cal.utc_date("crawled_at").alias("crawl_day")).agg(F.count(F.lit(1)).alias("n")))
    until = F.coalesce(F.date_sub(F.lead("crawl_day").over(Window.orderBy("crawl_day")), 1), F.col("crawl_day"))
    filled = (crawled.withColumn("until", until).select("crawl_day", "n", F.explode(F.sequence("crawl_day", "until")).alias("day"))
              .select("day", F.when(F.col("day") == F.col("crawl_day"), F.col("n")).otherwise(F.lit(0)).alias("records")))
    before = Window.orderBy("day").rowsBetween(-days, -1)
    seen = filled.withColumn("_seen", F.sort_array(F.collect_list("records").over(before)))
    n = F.size("_seen")
    middle = (F.get("_seen", F.floor((n - 1) / 2).cast("int")) + F.get("_seen", F.floor(n / 2).cast("int"))) / F.lit(2.0)
    return (seen.select("day", "records", F.when(n > 0, middle).alias("usual"))
            .withColumn("low", F.coalesce(F.col("records") < F.col("usual") * low_share, F.lit(False))))


def late_data_restatement(skills: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Mentions per crawl month and category: known when the month closed, known now, and the share that was missing."""
    month = cal.month_start("crawled_at")
    in_time = cal.utc_date("ingested_at") < F.add_months(month, 1)
    dated = skills.select(month.alias("month"), in_time.alias("in_time"), "skills")
    categories = tax.category_list(F.col("skills"), tax.category_map(taxonomy))
    return (explode_elements(dated, categories, "category", keep=["month", "in_time"])
            .groupBy("month", "category")
            .agg(F.count_if("in_time").alias("closing_mentions"), F.count(F.lit(1)).alias("final_mentions"))
            .withColumn("missing_share", (F.col("final_mentions") - F.col("closing_mentions")) / F.col("final_mentions")))


def salary_by_language(current: DataFrame) -> DataFrame:
    """Median and interquartile range of the salary buckets offered by postings asking for each language."""
    pairs = F.flatten(F.transform("languages", lambda lang: F.transform(
        "salary_buckets", lambda b, i: F.struct(lang.alias("language"), b.alias("bucket"), (i == 0).alias("first")))))
    quartiles = F.percentile("bucket", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return (inline_elements(current, pairs, "language")
            .groupBy("language").agg(F.count_if("first").alias("postings"), quartiles.alias("q"))
            .select("language", "postings", F.col("q")[1].alias("median_bucket"), (F.col("q")[2] - F.col("q")[0]).alias("spread")))


def skill_adoption(skills: DataFrame) -> DataFrame:
    """Employers asking for a skill for the first time, per month, and in total so far."""
    dated = with_company_key(skills).select("company_key", cal.month_start("crawled_at").alias("month"), "skills")
    adopted = (explode_elements(dated, "skills", "skill", keep=["company_key", "month"])
               .groupBy("company_key", "skill").agg(F.min("month").alias("month")))
    so_far = Window.partitionBy("skill").orderBy("month")  # one row per month
    return (adopted.groupBy("skill", "month").agg(F.count(F.lit(1)).alias("new_employers"))
            .withColumn("total_employers", F.sum("new_employers").over(so_far)))


def skill_pay_premium(current: DataFrame, penalty: float = 1.0) -> DataFrame:
    """What naming a skill adds to a posting's pay, other skills held equal.

    A linear fit of the middle of the salary buckets on the skills named, with
    ``penalty`` on the squared premiums but not on the base pay. One Spark
    aggregation gives the sums the fit needs, at most one row per pair of
    vocabulary skills; the equations are then solved at once.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    pay = (F.array_min("salary_buckets") + F.array_max("salary_buckets")) / F.lit(2.0)
    nothing = F.lit(None).cast("string")
    alone = F.transform("skills", lambda s: F.struct(s.alias("a"), nothing.alias("b")))
    terms = F.concat(F.array(F.struct(nothing.alias("a"), nothing.alias("b"))), alone, ordered_pairs(F.col("skills")))
    paid = current.select(pay.alias("pay"), terms.alias("terms"))
    sums = (paid.select("pay", F.inline_outer("terms")).groupBy("a", "b")
            .agg(F.count("pay").alias("n"), F.sum("pay").alias("total")).where("n > 0").collect())
    spark = current.sparkSession
    schema = "skill string, postings bigint, premium double"
    base = next((r for r in sums if r["a"] is None), None)
    names = sorted(r["a"] for r in sums if r["a"] is not None and r["b"] is None)
    if not names:
        return spark.createDataFrame([], schema)
    at = {s: i for i, s in enumerate(names)}
    held, total, both = np.zeros(len(names)), np.zeros(len(names)), np.zeros((len(names), len(names)))
    for r in sums:
        if r["a"] is not None and r["b"] is None:
            held[at[r["a"]]], total[at[r["a"]]] = r["n"], r["total"]
        elif r["a"] is not None:
            both[at[r["a"]], at[r["b"]]] = both[at[r["b"]], at[r["a"]]] = r["n"]
    np.fill_diagonal(both, held)
    # Sums around the means take the base pay out of the equations.
    spread = both - np.outer(held, held) / base["n"]
    premium = np.linalg.solve(spread + penalty * np.eye(len(names)), total - held * base["total"] / base["n"])
    return spark.createDataFrame([(s, int(held[i]), float(premium[i])) for s, i in at.items()], schema)


def market_report(monthly: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per month and skill category: postings, their share, employers, typical pay, leading skill and rank.

    ``monthly`` holds one row per month and posting with its company, skills
    and salary buckets; it is read several times, so pass a written table.
    """
    cmap = tax.category_map(taxonomy)
    rows = monthly.select("month", company_key().alias("company_key"), F.array_min("salary_buckets").alias("low"), "skills")
    totals = monthly.groupBy("month").agg(F.count(F.lit(1)).alias("_all"))
    summary = (explode_elements(rows, tax.categories_of(F.col("skills"), cmap), "category", keep=["month", "company_key", "low"])
               .groupBy("month", "category")
               .agg(F.count(F.lit(1)).alias("postings"), F.count_distinct("company_key").alias("employers"), F.median("low").alias("median_low")))
    held = F.transform("skills", lambda s: F.struct(F.try_element_at(cmap, s).alias("category"), s.alias("skill")))
    leading = (inline_elements(rows, held, "category", keep=["month"])
               .groupBy("month", "category", "skill").agg(F.count(F.lit(1)).alias("n"))
               .groupBy("month", "category").agg(_most("n", "skill").alias("top_skill")))
    order = Window.partitionBy("month").orderBy(F.desc("postings"), F.asc("category"))  # one row per category
    return (summary.join(leading, ["month", "category"]).join(totals, "month")
            .select("month", "category", "postings", (F.col("postings") / F.col("_all")).alias("share"), "employers", "median_low",
                    "top_skill", F.row_number().over(order).cast("int").alias("rank")))
