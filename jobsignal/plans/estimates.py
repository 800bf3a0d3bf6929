"""Approximate queries: distinct counts, quantiles, heavy hitters, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsignal.operators import approximate as approx
from jobsignal.operators import demand, tagging
from jobsignal.operators import salary as sal
from jobsignal.plans import inputs
from jobsignal.sources import tables


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_salary_quantiles(inputs.extracted(spark, data_dir, keep=()),
                                          tables.skill_categories(spark, data_dir))


def approx_top_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    skills = tagging.tag_family(tables.postings(spark, data_dir), inputs.vocabulary(spark, data_dir), "skills",
                                keep=[])
    return approx.top_skills(demand.explode_skills(skills, keep=()))


def sampled_salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact copies of a posting are sampled one by one, told apart by where they lie in the landing files."""
    rows = tables.postings(spark, data_dir, heavy=False).select("posting_id", "crawled_at", "benefits", "_metadata.file_name", "_metadata.row_index")
    sample = tables.spread(approx.hash_sample(rows).select("benefits"))
    return approx.scaled_bucket_counts(sal.salary_buckets(sample, keep=()))
