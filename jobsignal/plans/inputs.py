"""Shared inputs of the queries: tables, vocabulary, taxonomy, derived views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsignal.operators import extract as ex
from jobsignal.operators import history
from jobsignal.operators.vocabulary import Vocabulary
from jobsignal.sources import tables


def vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary.from_dataframe(tables.vocab_terms(spark, data_dir))


def extracted(spark: SparkSession, data_dir: str, keep=("posting_id", "crawled_at", "company")) -> DataFrame:
    return ex.extract_postings(tables.postings(spark, data_dir), vocabulary(spark, data_dir), keep=keep)


def distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.distinct_postings(tables.postings(spark, data_dir, heavy=False))

