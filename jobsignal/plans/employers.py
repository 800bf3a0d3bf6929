"""Queries that compare employers with each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsignal.operators import alike, tagging
from jobsignal.operators.history import latest_versions
from jobsignal.plans import inputs
from jobsignal.sources import tables


def employer_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The skills that each employer with at least 20 current postings asks for."""
    tagged = tagging.tag_family(tables.postings(spark, data_dir), inputs.vocabulary(spark, data_dir), "skills", keep=("posting_id", "crawled_at", "company"))
    return alike.employer_skill_sets(latest_versions(tagged), least_postings=20)


def company_skill_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each sizeable employer, the five that ask for the most similar skills."""
    return alike.most_alike(employer_sets(spark, data_dir), top=5)
