"""Source and sink queries: reading crawl files, writing JSON Lines, search
documents and bulk-load exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.operators.demand import category_counts_from
from jobsignal.operators.extract import EXTRACTED_SCHEMA, publish_postings
from jobsignal.plans import inputs
from jobsignal.plans.history import current_postings
from jobsignal.plans.insight_job import CATEGORY_INDEX, POSTINGS_INDEX, folder_for
from jobsignal.plans.tags import EXTRACTED_CTE
from jobsignal.session import job_folder
from jobsignal.sinks import documents as docs
from jobsignal.sinks.bulk_source import BulkDocuments
from jobsignal.sinks.json_files import read_json_lines, write_json_lines
from jobsignal.sinks.versions import new_version
from jobsignal.sources import tables
from jobsignal.sources.crawl_json import scan_json_content

# Reference SQL (DuckDB) for the published documents.
JSON_DOCUMENTS_SQL = EXTRACTED_CTE + """
SELECT posting_id, CAST(json_object(
  'posting_id', posting_id,
  'crawled_at', strftime(timezone('UTC', crawled_at), '%Y-%m-%dT%H:%M:%S.%fZ'),
  'company', company, 'frameworks', frameworks, 'languages', languages,
  'design_patterns', design_patterns, 'salary_buckets', salary_buckets) AS VARCHAR) AS document
FROM ext
"""

PUBLISHED_COLUMNS = ["posting_id", "crawled_at", "company", "frameworks", "languages", "design_patterns",
                     "salary_buckets"]


def json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of every crawl file as the permissive multi-line reader sees them."""
    return scan_json_content(tables.crawl_files(spark, data_dir).select("file_path", "content"))


def json_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write extracted postings as JSON Lines (replacing the folder) and read them back."""
    path = f"{folder_for(spark, 'json_sink', data_dir)}/extracted"
    write_json_lines(inputs.extracted(spark, data_dir), path)
    return read_json_lines(spark, path, EXTRACTED_SCHEMA)


def json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """One JSON document per published posting row, NULL fields kept."""
    published = publish_postings(inputs.extracted(spark, data_dir))
    return docs.json_documents(published, PUBLISHED_COLUMNS, keep=["posting_id"])


def index_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-load files for the postings and category-count indexes, read back.

    The extracted rows are staged once, so both exports read the same rows
    and the tagging runs once.
    """
    out = folder_for(spark, "index_export", data_dir)
    staged = new_version(f"{out}/staged")
    inputs.extracted(spark, data_dir).write.parquet(staged)
    extracted = spark.read.parquet(staged)
    postings_docs = docs.json_documents(publish_postings(extracted), PUBLISHED_COLUMNS, keep=[])
    counts = category_counts_from(extracted.select("skills"), tables.skill_categories(spark, data_dir))
    category_docs = docs.json_documents(counts, ["category", "mentions"], keep=[])
    docs.write_bulk_files(docs.bulk_lines(postings_docs, POSTINGS_INDEX), f"{out}/{POSTINGS_INDEX}")
    docs.write_bulk_files(docs.bulk_lines(category_docs, CATEGORY_INDEX), f"{out}/{CATEGORY_INDEX}")
    return (
        docs.read_bulk_documents(spark, f"{out}/{POSTINGS_INDEX}").select(
            F.lit(POSTINGS_INDEX).alias("index_name"), "document")
        .unionByName(docs.read_bulk_documents(spark, f"{out}/{CATEGORY_INDEX}").select(
            F.lit(CATEGORY_INDEX).alias("index_name"), "document"))
    )


def recruit_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current postings as documents keyed by posting id, exported for upsert.

    Each action line carries the posting id, so loading an export again, or a
    later one after re-crawls, replaces documents instead of adding them.
    """
    out = folder_for(spark, "recruit_index_upsert", data_dir)
    current = current_postings(spark, data_dir)
    keyed = docs.json_documents(current, PUBLISHED_COLUMNS, keep=["posting_id"])
    docs.write_bulk_files(docs.bulk_lines(keyed, POSTINGS_INDEX, id_col="posting_id"), out)
    return docs.read_bulk_documents(spark, out).select(
        F.get_json_object("document", "$.posting_id").cast("bigint").alias("doc_id"), "document")


def bulk_source_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published postings written through the bulk-load data source, as action and document lines, and read back."""
    spark.dataSource.register(BulkDocuments)
    path = job_folder(spark, "bulk_source_export", fresh=True)
    published = publish_postings(inputs.extracted(spark, data_dir))
    lines = docs.bulk_lines(docs.json_documents(published, PUBLISHED_COLUMNS, keep=["posting_id"]), POSTINGS_INDEX, id_col="posting_id")
    lines.write.format("bulk_documents").mode("append").save(path)
    return spark.read.format("bulk_documents").load(path)
