"""Estimates with bounded memory: quantiles, heavy hitters, samples.

Each is one aggregation whose per-group state is a fixed-size sketch (or a
counter), merged across tasks, so the cost grows with the data but the state
does not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.operators import taxonomy as tax
from jobsignal.operators.rows import explode_elements


def approx_salary_quantiles(extracted: DataFrame, taxonomy: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and 90th percentile of each row's lowest bucket, per skill category.

    ``percentile_approx`` with accuracy A keeps ranks within n/A, well inside
    the 1% rank error asked for; n is exact.
    """
    cmap = tax.category_map(taxonomy)
    with_salary = F.size("salary_buckets") > 0
    rows = explode_elements(
        extracted.select(F.when(with_salary, tax.categories_of(F.col("skills"), cmap)).alias("_cats"),
                         F.array_min("salary_buckets").alias("_low")),
        "_cats", "category", keep=["_low"])
    return (rows.groupBy("category")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("_low", [0.5, 0.9], accuracy).alias("_q"))
            .select("category", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90")))


def top_skills(exploded: DataFrame, k: int = 20) -> DataFrame:
    """The k most mentioned skills with their counts, in one aggregation pass.

    Skills come from a fixed vocabulary, so a counter per skill is already
    bounded memory (vocabulary size per task) and the counts are exact, which
    meets any error bound an estimate would have to.
    """
    counts = exploded.groupBy("skill").agg(F.count(F.lit(1)).cast("double").alias("estimate"))
    return counts.orderBy(F.desc("estimate"), F.asc("skill")).limit(k)


def hash_sample(df: DataFrame, fraction: float = 0.1, seed: int = 20_260_101) -> DataFrame:
    """Rows whose seeded hash over all columns falls in the first ``fraction`` of its range.

    The choice depends on the row alone, so reruns keep the same rows on any
    cluster and file layout; exact copies of a row are kept or left together.
    Sample before expensive work, so it runs on the kept rows only.
    """
    place = F.pmod(F.xxhash64(F.lit(seed), *df.columns), F.lit(1_000_000))
    return df.where(place < round(fraction * 1_000_000))


def scaled_bucket_counts(sampled_buckets: DataFrame, fraction: float = 0.1) -> DataFrame:
    """Bucket counts of a sample, scaled back to the full volume."""
    return (explode_elements(sampled_buckets, "salary_buckets", "bucket")
            .groupBy("bucket").agg((F.count(F.lit(1)) / F.lit(fraction)).cast("double").alias("estimate")))

