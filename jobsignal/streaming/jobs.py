"""Structured Streaming jobs over postings as they land.

The source is the landing folder, read as a file stream under the fixed
schema: each new Parquet file is picked up once, in arrival order, and the
query's checkpoint records which files and which state each micro-batch
committed. Every job runs with a checkpoint location, so a stopped job
restarted on the same location neither loses nor repeats rows:

- ``extract_stream`` appends one extracted row per input row to a Parquet
  sink (the file sink's log makes the append exactly-once);
- ``daily_skill_counts_stream`` and ``category_counts_stream`` keep running
  counts as state and write the whole small result as a new version each
  micro-batch (complete mode; a replayed batch writes the same result again,
  and readers take the newest complete version);
- ``watermarked_skill_counts_stream`` finalises each day two days behind the
  newest crawl time and drops rows later than that (append mode);
- ``late_arrivals_stream`` counts rows per ingest day and closes a day once
  the watermark has passed it; each batch appends the days it changed;
- ``distinct_stream`` remembers every (posting_id, crawled_at) it has passed
  on (a RocksDB state store, so the key set can outgrow memory).
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jobsignal.config import DEFAULT_SALARY, SalarySettings
from jobsignal.functions import calendar as cal
from jobsignal.operators import taxonomy as tax
from jobsignal.operators.extract import extract_postings
from jobsignal.operators.rows import explode_elements
from jobsignal.operators.tagging import tag_family
from jobsignal.operators.vocabulary import Vocabulary
from jobsignal.sinks.versions import latest_version, new_version
from jobsignal.sources.tables import POSTINGS_SCHEMA

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
BATCH_BYTES = 64 << 30


def _is_dir(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def postings_stream(spark: SparkSession, source: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Landing rows as a stream; ``source`` is a folder of files, or one file.

    A micro-batch takes files until they reach ``batch_bytes``, at least one.
    """
    reader = spark.readStream.schema(POSTINGS_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
    if _is_dir(spark, source):
        return reader.parquet(source)
    parent, name = posixpath.split(source.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(parent)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _start(stream: DataFrame, checkpoint: str, available_now: bool, mode: str = "append"):
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")


def _version_each_batch(path: str):
    """Write each micro-batch's complete result as a new version of ``path``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(new_version(path))
    return write


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete result written by a complete-mode stream."""
    return spark.read.parquet(latest_version(spark, path))


def extract_stream(spark: SparkSession, source: str, vocab: Vocabulary, sink: str, checkpoint: str,
                   settings: SalarySettings = DEFAULT_SALARY, available_now: bool = True,
                   batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Append extracted postings to a Parquet sink as rows land."""
    rows = extract_postings(postings_stream(spark, source, batch_bytes), vocab, settings)
    query = _start(rows, checkpoint, available_now).format("parquet").start(sink)
    if available_now:
        _run(query)
    return query


def daily_skill_counts_stream(spark: SparkSession, source: str, vocab: Vocabulary, result: str,
                              checkpoint: str, available_now: bool = True,
                              batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Running postings per (crawl day, skill); late rows still count for their day."""
    skills = tag_family(postings_stream(spark, source, batch_bytes), vocab, "skills")
    dated = skills.select(cal.utc_date("crawled_at").alias("day"), "skills")
    counts = (explode_elements(dated, "skills", "skill", keep=["day"])
              .groupBy("day", "skill").agg(F.count(F.lit(1)).alias("postings")))
    query = _start(counts, checkpoint, available_now, "complete").foreachBatch(_version_each_batch(result)).start()
    if available_now:
        _run(query)
    return query


def watermarked_skill_counts_stream(spark: SparkSession, source: str, vocab: Vocabulary, sink: str,
                                    checkpoint: str, delay: str = "2 days",
                                    available_now: bool = True,
                                    batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Daily skill counts emitted once final: after the watermark passes the day.

    Rows whose crawl time is already behind the watermark when they arrive
    are dropped, which bounds the state to the open days.
    """
    skills = tag_family(postings_stream(spark, source, batch_bytes), vocab, "skills")
    counts = (skills.withWatermark("crawled_at", delay)
              .select(F.window("crawled_at", "1 day").alias("w"), F.explode_outer("skills").alias("skill"))
              .where(F.col("skill").isNotNull())
              .groupBy("w", "skill").agg(F.count(F.lit(1)).alias("postings"))
              .select(cal.utc_date(F.col("w.start")).alias("day"), "skill", "postings"))
    query = _start(counts, checkpoint, available_now).format("parquet").start(sink)
    if available_now:
        _run(query)
    return query


def distinct_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    available_now: bool = True,
                    batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Pass on each (posting_id, crawled_at) once, the first time it lands."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    rows = postings_stream(spark, source, batch_bytes).dropDuplicates(["posting_id", "crawled_at"])
    query = _start(rows, checkpoint, available_now).format("parquet").start(sink)
    if available_now:
        _run(query)
    return query


def category_counts_stream(spark: SparkSession, source: str, vocab: Vocabulary, taxonomy: DataFrame,
                           result: str, checkpoint: str, available_now: bool = True,
                           batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Running mentions per category; the taxonomy is fixed for the run."""
    cmap = tax.category_map(taxonomy)
    skills = tag_family(postings_stream(spark, source, batch_bytes), vocab, "skills")
    counts = (explode_elements(skills, tax.category_list(F.col("skills"), cmap), "category")
              .groupBy("category").agg(F.count(F.lit(1)).alias("mentions")))
    query = _start(counts, checkpoint, available_now, "complete").foreachBatch(_version_each_batch(result)).start()
    if available_now:
        _run(query)
    return query


def late_arrivals_stream(spark: SparkSession, source: str, result: str, checkpoint: str, late_hours: float = 48.0,
                         delay: str = "2 days", available_now: bool = True, batch_bytes: int = BATCH_BYTES) -> StreamingQuery:
    """Rows per ingest day, and how many came over ``late_hours`` after their crawl.

    Every batch appends the counts of the days it touched. Counts only grow,
    so readers take a day's largest ones and a repeated batch changes nothing.
    """
    late = cal.hours_between("ingested_at", "crawled_at") > late_hours
    counts = (postings_stream(spark, source, batch_bytes).select("ingested_at", late.alias("late"))
              .withWatermark("ingested_at", delay)
              .groupBy(F.window("ingested_at", "1 day").alias("w"))
              .agg(F.count(F.lit(1)).alias("arrived"), F.count_if("late").alias("late"))
              .select(cal.utc_date(F.col("w.start")).alias("day"), "arrived", "late"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(result)

    query = _start(counts, checkpoint, available_now, "update").foreachBatch(append).start()
    if available_now:
        _run(query)
    return query


def read_late_arrivals(spark: SparkSession, result: str) -> DataFrame:
    """The counts of each day as of the newest batch."""
    written = spark.read.schema("day date, arrived bigint, late bigint").parquet(result)
    return written.groupBy("day").agg(F.max("arrived").alias("arrived"), F.max("late").alias("late"))
