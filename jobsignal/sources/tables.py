"""Readers for the landing and configuration tables.

Each table is a Parquet dataset ``<data_dir>/<name>.parquet`` read under an
explicit schema, so no inference pass runs and Catalyst can prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSTINGS_SCHEMA = (
    "posting_id bigint, company string, description string, requirements string, "
    "benefits string, how_to_apply string, crawled_at timestamp, ingested_at timestamp"
)
CRAWL_FILES_SCHEMA = "file_path string, crawled_at timestamp, content string"
VOCAB_SCHEMA = "family string, ord int, term string, is_regex boolean"
TAXONOMY_SCHEMA = "skill string, category string"

SCHEMAS = {
    "postings": POSTINGS_SCHEMA,
    "crawl_files": CRAWL_FILES_SCHEMA,
    "vocab_terms": VOCAB_SCHEMA,
    "skill_categories": TAXONOMY_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


# Session setting: how many partitions landing scans are dealt into for per-row
# work such as tagging. Unset by default, which leaves scans as they are.
SCAN_PARTITIONS = "spark.jobsignal.scanPartitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan into the number of partitions the session asks for, if it does.

    A Parquet row group is the smallest unit a scan can split, so this helps
    tables written as a few large row groups. A landing folder of many files
    needs no setting and gets no shuffle.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def postings(spark: SparkSession, data_dir: str, heavy: bool = True) -> DataFrame:
    """The landing table; ``heavy`` spreads it for per-row work such as tagging."""
    df = read_table(spark, data_dir, "postings")
    return spread(df) if heavy else df


def crawl_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "crawl_files"))


def vocab_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "vocab_terms")


def skill_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "skill_categories")
