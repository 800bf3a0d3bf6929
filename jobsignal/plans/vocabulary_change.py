"""Bringing stored extracted postings up to date with a changed vocabulary.

Only terms that are new to a family are searched for in the posting texts;
everything else is taken over from the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.config import FAMILIES
from jobsignal.operators.extract import extract_postings
from jobsignal.operators.tagging import TEXT_COLUMN, family_tags, with_tagging_text
from jobsignal.operators.vocabulary import Vocabulary
from jobsignal.session import job_folder
from jobsignal.sinks.versions import latest_version, new_version
from jobsignal.sources import tables

KEY = ["posting_id", "crawled_at"]


def without_padding(vocab_terms: DataFrame) -> DataFrame:
    """The vocabulary with the outer spaces of its literal terms removed."""
    return vocab_terms.withColumn("term", F.when(F.col("is_regex"), F.col("term")).otherwise(F.trim("term")))


def retagged(stored: DataFrame, postings: DataFrame, old: Vocabulary, new: Vocabulary) -> DataFrame:
    """``stored`` (extracted under ``old``) with the tags that ``new`` gives.

    The texts are read in the scan of ``postings``; the join carries short
    arrays. Rows with equal keys are copies, so one of them speaks for all.
    """
    known = {f: {(t.term, t.is_regex) for t in old.family(f)} for f in FAMILIES}
    added = {f: [t for t in new.family(f) if (t.term, t.is_regex) not in known[f]] for f in FAMILIES}
    texts = with_tagging_text(postings).select(*KEY, TEXT_COLUMN)
    found = texts.select(*KEY, *[family_tags(F.col(TEXT_COLUMN), added[f]).alias(f"_{f}") for f in FAMILIES]).dropDuplicates(KEY)

    def tags(family: str) -> F.Column:
        hits = [F.when(F.array_contains(f"_{family}" if t in added[family] else family, t.term), F.lit(t.term)) for t in new.family(family)]
        return F.array_compact(F.array(*hits)) if hits else F.array().cast("array<string>")

    joined = stored.join(found, KEY, "left")
    return joined.select(*[tags(c).alias(c) if c in FAMILIES else F.col(c) for c in stored.columns])


def rows_with(extracted: DataFrame, terms: list[tuple[str, int, str]], name: str) -> DataFrame:
    """(family, ord, ``name``): rows tagged with each (family, ord, term), in one pass."""
    counts = extracted.agg(*[F.count_if(F.array_contains(family, term)).alias(f"n{i}") for i, (family, _, term) in enumerate(terms)])
    listed = F.array(*[F.struct(F.lit(family).alias("family"), F.lit(place).alias("ord"), F.col(f"n{i}").alias(name))
                       for i, (family, place, _) in enumerate(terms)])
    return counts.select(F.inline(listed))


def change_vocabulary(spark: SparkSession, path: str, postings: DataFrame, old_terms: DataFrame, new_terms: DataFrame) -> DataFrame:
    """Update the extracted table at ``path`` and return, per changed term, the postings it matched before and matches now."""
    old, new = Vocabulary.from_dataframe(old_terms), Vocabulary.from_dataframe(new_terms)
    stored = spark.read.parquet(latest_version(spark, path))
    retagged(stored, postings, old, new).write.parquet(new_version(path))
    updated = spark.read.parquet(latest_version(spark, path))
    changed = (old_terms.select("family", "ord", F.col("term").alias("old_term"))
               .join(new_terms.select("family", "ord", F.col("term").alias("new_term")), ["family", "ord"]).where("old_term <> new_term"))
    rows = changed.collect()  # rows of a configuration table
    if not rows:
        return changed.select("*", F.lit(0).cast("bigint").alias("postings_before"), F.lit(0).cast("bigint").alias("postings_after"))
    before = rows_with(stored, [(r.family, r.ord, r.old_term) for r in rows], "postings_before")
    after = rows_with(updated, [(r.family, r.ord, r.new_term) for r in rows], "postings_after")
    return changed.join(before, ["family", "ord"]).join(after, ["family", "ord"])


def vocabulary_change_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all postings, then remove the padding of the vocabulary's terms and update the stored table."""
    postings, terms = tables.postings(spark, data_dir), tables.vocab_terms(spark, data_dir)
    path = job_folder(spark, "vocabulary_change", fresh=True)
    extract_postings(postings, Vocabulary.from_dataframe(terms)).write.parquet(new_version(path))
    return change_vocabulary(spark, path, postings, terms, without_padding(terms))
