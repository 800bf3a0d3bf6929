"""Extraction: one posting in, its company, four tag arrays and salary buckets out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.config import DEFAULT_SALARY, FAMILIES, SalarySettings
from jobsignal.functions import salary as S
from jobsignal.functions.text import nfkc, tagging_text
from jobsignal.operators.tagging import TEXT_COLUMN, family_tags
from jobsignal.operators.vocabulary import Vocabulary

EXTRACTED_ARRAYS = FAMILIES + ("salary_buckets",)
EXTRACTED_SCHEMA = (
    "posting_id bigint, crawled_at timestamp, company string, frameworks array<string>, "
    "languages array<string>, design_patterns array<string>, skills array<string>, "
    "salary_buckets array<int>"
)


def extract_postings(df: DataFrame, vocab: Vocabulary, settings: SalarySettings = DEFAULT_SALARY,
                     keep=("posting_id", "crawled_at", "company")) -> DataFrame:
    """One row per input row: the kept columns, four tag arrays and salary buckets.

    A narrow transformation: no shuffle, so it pipelines with the scan. The
    text is prepared once per row and the benefits NFKC-normalised once (the
    only Python step, Arrow-batched).
    """
    keep = list(keep)
    staged = df.select(*keep, tagging_text().alias(TEXT_COLUMN), nfkc("benefits").alias("_salary_text"))
    text = F.col(TEXT_COLUMN)
    return staged.select(
        *keep,
        *[family_tags(text, vocab.family(f)).alias(f) for f in FAMILIES],
        S.salary_buckets(F.col("_salary_text"), settings).alias("salary_buckets"),
    )


def publish_postings(extracted: DataFrame) -> DataFrame:
    """The published form: every extracted column except the skills array."""
    return extracted.drop("skills")
