"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all rows the one before
it kept. ``run`` writes each stage's result to the shared folder and reads it
back, so a lost executor never repeats more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsignal.llm import exact_dedup, mixing, packing, quality, simhash
from jobsignal.llm.common import read_source, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents the quality model does not reject."""
    return quality.drop_poor_documents(docs, read_source(spark, data_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group with nearly equal fingerprints."""
    return simhash.drop_near_duplicates(docs, words=3, max_bits=3)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in the order of the mix of their sources."""
    return mixing.in_mix_order(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 1,024 tokens; read by ``sequence_id``, they follow the mix of sources.

    Files may be read in any order, so each document's place in the mix is
    worked out again, from its id and source, and only token counts are moved.
    """
    counts = written(packing.token_counts(docs, capacity=1024, end_id=2), "token_counts")
    return packing.pack_in_order(mixing.in_mix_order(counts), capacity=1024)


STAGES = [("quality classifier", keep_good_documents), ("exact dedup", drop_copies), ("near dedup", drop_near_copies),
          ("source mixing", mix), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_source(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
