"""Streaming queries: each runs its stream over the landing table until every
available file is processed (available-now trigger), then returns the sink
or result table. A fresh checkpoint per call keeps the runs independent; a
scheduled deployment would keep one checkpoint and trigger it repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsignal.operators.vocabulary import Vocabulary
from jobsignal.session import job_folder
from jobsignal.sources import tables
from jobsignal.streaming import jobs, withdrawals


def _setup(spark: SparkSession, data_dir: str, name: str):
    folder = job_folder(spark, name, fresh=True)
    return tables.table_path(data_dir, "postings"), folder


def _vocab(spark: SparkSession, data_dir: str) -> Vocabulary:
    return Vocabulary.from_dataframe(tables.vocab_terms(spark, data_dir))


def posting_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    source, folder = _setup(spark, data_dir, "posting_stream_job")
    jobs.extract_stream(spark, source, _vocab(spark, data_dir), f"{folder}/sink", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/sink")


def stream_daily_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    source, folder = _setup(spark, data_dir, "stream_daily_skill_counts")
    jobs.daily_skill_counts_stream(spark, source, _vocab(spark, data_dir), f"{folder}/result",
                                   f"{folder}/checkpoint")
    return jobs.read_result(spark, f"{folder}/result")


def stream_watermarked_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    source, folder = _setup(spark, data_dir, "stream_watermarked_skill_counts")
    jobs.watermarked_skill_counts_stream(spark, source, _vocab(spark, data_dir), f"{folder}/sink",
                                         f"{folder}/checkpoint")
    return spark.read.schema("day date, skill string, postings bigint").parquet(f"{folder}/sink")


def stream_distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    source, folder = _setup(spark, data_dir, "stream_distinct_postings")
    jobs.distinct_stream(spark, source, f"{folder}/sink", f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/sink")


def stream_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    source, folder = _setup(spark, data_dir, "stream_category_counts")
    jobs.category_counts_stream(spark, source, _vocab(spark, data_dir), tables.skill_categories(spark, data_dir),
                                f"{folder}/result", f"{folder}/checkpoint")
    return jobs.read_result(spark, f"{folder}/result")


def stream_late_arrival_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per ingest day that arrived later than the streams wait for them."""
    source, folder = _setup(spark, data_dir, "stream_late_arrival_monitor")
    jobs.late_arrivals_stream(spark, source, f"{folder}/result", f"{folder}/checkpoint")
    return jobs.read_late_arrivals(spark, f"{folder}/result")


def posting_withdrawal_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings not crawled again for 30 days."""
    source, folder = _setup(spark, data_dir, "posting_withdrawal_stream")
    withdrawals.withdrawal_stream(spark, source, f"{folder}/sink", f"{folder}/checkpoint")
    return withdrawals.read_withdrawals(spark, f"{folder}/sink")
