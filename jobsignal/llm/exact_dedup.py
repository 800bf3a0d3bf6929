"""Exact deduplication by skew-safe combining.

Texts are equal when they are identical after lower-casing A-Z. Copies are
merged in three stages, each of which compares the full text beside its
digest:

1. every task merges the copies it has read (map-side aggregation);
2. what is left of a text is merged within each of its ``salts`` parts, so a
   text that fills a third of the corpus is spread over many tasks;
3. the winners of the parts meet: at most ``salts`` rows per text.

Documents then look their verdict up by digest and salt, so this step is as
evenly spread as stage 2. Two different texts sharing a digest stop the job
with an error instead of being merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.llm.common import ASCII_LOWER, ASCII_UPPER, column, free_name, id_key, text_or_empty


def sha256_hex(text: Column) -> Column:
    return F.coalesce(F.sha2(text.cast("binary"), 256), F.lit(""))  # never NULL, which spares a filter that hashes again


def _salts(df: DataFrame, salts: int | None) -> int:
    """By default as many parts as the session shuffles into, so parts shrink as the cluster grows."""
    return salts or max(16, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _keys(docs: DataFrame, id_col: str, text_col: str, salts: int, digest) -> list[Column]:
    content = F.translate(text_or_empty(text_col), ASCII_UPPER, ASCII_LOWER)
    return [content.alias("content"), digest(content).alias("digest"),
            F.pmod(F.xxhash64(column(id_col)), F.lit(salts)).cast("int").alias("salt")]


def text_groups(docs: DataFrame, id_col="doc_id", text_col="text", salts: int | None = None,
                digest=sha256_hex) -> DataFrame:
    """(digest, salt, keep_id, group_size): for each text and salt, the id that stays."""
    keyed = docs.select(column(id_col).alias("id"), *_keys(docs, id_col, text_col, _salts(docs, salts), digest))
    parts = keyed.groupBy("digest", "salt", "content").agg(F.max("id").alias("part_winner"),
                                                           F.count(F.lit(1)).alias("part_size"))
    by_digest = Window.partitionBy("digest").orderBy("content")
    by_text = Window.partitionBy("digest", "content")
    clash = F.raise_error(F.lit("two different texts share a digest"))
    return (parts.withColumn("text_no", F.dense_rank().over(by_digest))
            .withColumn("keep_id", F.max("part_winner").over(by_text))
            .select("digest", "salt", F.when(F.col("text_no") == 1, F.col("keep_id")).otherwise(clash.cast(parts.schema["part_winner"].dataType)).alias("keep_id"),
                    F.sum("part_size").over(by_text).alias("group_size")))


def exact_duplicates(docs: DataFrame, id_col="doc_id", text_col="text", salts: int | None = None,
                     digest=sha256_hex) -> DataFrame:
    """One row per document: id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays; NULL text counts as
    empty text, a NULL id is smaller than any other. Rows that repeat an id
    and its text count towards ``group_size`` and exactly one of them is
    kept. An empty table gives an empty result; other columns are ignored.
    """
    salts = _salts(docs, salts)
    groups = text_groups(docs, id_col, text_col, salts, digest)
    members = docs.select(column(id_col).alias("id"), *_keys(docs, id_col, text_col, salts, digest)).drop("content")
    first = Window.partitionBy("digest", "salt").orderBy(F.col("id").desc_nulls_last())
    return (members.join(groups, ["digest", "salt"])
            .withColumn("place", F.row_number().over(first))
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("place") == 1)).alias("kept"),
                    F.col("digest").alias("text_sha256")))


def drop_exact_duplicates(docs: DataFrame, id_col="doc_id", text_col="text", salts: int | None = None) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows that tie on id and text are told apart by a hash of the whole row,
    so a rerun keeps the same one.
    """
    salts = _salts(docs, salts)
    row = free_name(docs, "row")
    groups = text_groups(docs, id_col, text_col, salts)
    keyed = docs.select(F.struct(*[column(c) for c in docs.columns]).alias(row),
                        column(id_col).alias("id"), *_keys(docs, id_col, text_col, salts, sha256_hex)).drop("content")
    tied = Window.partitionBy("digest", "salt", "who").orderBy(F.xxhash64(row))
    stays = groups.select("digest", "salt", id_key(F.col("keep_id")).alias("who"))
    return (keyed.withColumn("who", id_key(F.col("id"))).join(stays, ["digest", "salt", "who"])
            .withColumn("place", F.row_number().over(tied)).where("place = 1")
            .select(*[F.col(row).getField(c).alias(c) for c in docs.columns]))
