"""The whole batch job: crawled JSON files in; extracted postings, publish
documents and category-count documents out.

1. Read every crawl file under the fixed five-field schema.
2. Tag each record and read its salary buckets, and write the extracted rows
   as a JSON Lines folder, replacing earlier output.
3. From that written folder (a cut in the lineage, so the tagging never runs
   twice and a lost executor does not recompute it), write one publish
   document per row without skills, and one category-count document per
   category, both as bulk-load files that replace earlier ones.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.config import DEFAULT_SALARY, SalarySettings
from jobsignal.operators import demand
from jobsignal.operators.extract import extract_postings
from jobsignal.operators.vocabulary import Vocabulary
from jobsignal.session import job_folder
from jobsignal.sinks import documents as docs
from jobsignal.sinks.json_files import read_json_lines, write_json_lines
from jobsignal.sources import tables
from jobsignal.sources.crawl_json import read_file_texts, scan_json_content

EXTRACTED_FILE_SCHEMA = (
    "file_path string, company string, frameworks array<string>, languages array<string>, "
    "design_patterns array<string>, skills array<string>, salary_buckets array<int>"
)
POSTINGS_INDEX = "recruit"
CATEGORY_INDEX = "grouped_knowledges"


def folder_for(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable output folder per job and input, so reruns replace outputs."""
    digest = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
    return job_folder(spark, f"{job}/{digest}")


def extract_files(files: DataFrame, vocab: Vocabulary, settings: SalarySettings = DEFAULT_SALARY) -> DataFrame:
    """Records of crawl files tagged and bucketed; file_path kept.

    ``files`` holds one row per file with its content, or the records that
    ``read_posting_files`` has read from real files.
    """
    records = scan_json_content(files.select("file_path", "content")) if "content" in files.columns else files
    return extract_postings(records, vocab, settings, keep=("file_path", "company"))


def run_posting_insight_job(spark: SparkSession, files: DataFrame, vocab: Vocabulary, taxonomy: DataFrame,
                            out_dir: str, settings: SalarySettings = DEFAULT_SALARY, supersede: bool = False) -> DataFrame:
    """Run the job into ``out_dir``; returns the extracted rows as written.

    A job that runs every night into one folder supersedes its earlier outputs.
    """
    extracted_dir = f"{out_dir}/extracted"
    write_json_lines(extract_files(files, vocab, settings), extracted_dir, supersede)
    extracted = read_json_lines(spark, extracted_dir, EXTRACTED_FILE_SCHEMA)

    publish = docs.json_documents(extracted.drop("skills"), keep=[])
    docs.write_bulk_files(docs.bulk_lines(publish, POSTINGS_INDEX), f"{out_dir}/{POSTINGS_INDEX}", supersede)
    categories = docs.json_documents(demand.category_counts_from(extracted, taxonomy), ["category", "mentions"], keep=[])
    docs.write_bulk_files(docs.bulk_lines(categories, CATEGORY_INDEX), f"{out_dir}/{CATEGORY_INDEX}", supersede)
    return extracted


def posting_folder_job(spark: SparkSession, pattern: str, vocab: Vocabulary, taxonomy: DataFrame, out_dir: str,
                       supersede: bool = False) -> DataFrame:
    """The batch job on the JSON files at a path pattern; returns mentions per skill category."""
    extracted = run_posting_insight_job(spark, read_file_texts(spark, pattern), vocab, taxonomy, out_dir, supersede=supersede)
    return demand.category_counts_from(extracted, taxonomy)


def posting_insight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = Vocabulary.from_dataframe(tables.vocab_terms(spark, data_dir))
    out = folder_for(spark, "posting_insight_job", data_dir)
    return run_posting_insight_job(spark, tables.crawl_files(spark, data_dir), vocab,
                                   tables.skill_categories(spark, data_dir), out)


def read_outputs(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The written outputs of a run, for checking and downstream loads."""
    return {
        "extracted": read_json_lines(spark, f"{out_dir}/extracted", EXTRACTED_FILE_SCHEMA),
        POSTINGS_INDEX: docs.read_bulk_documents(spark, f"{out_dir}/{POSTINGS_INDEX}"),
        CATEGORY_INDEX: docs.read_bulk_documents(spark, f"{out_dir}/{CATEGORY_INDEX}")
        .select(F.get_json_object("document", "$.category").alias("category"),
                F.get_json_object("document", "$.mentions").cast("bigint").alias("mentions")),
    }
