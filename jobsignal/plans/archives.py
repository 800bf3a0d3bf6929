"""Tables that keep every version of a posting: content history and monthly archive.

Both take batches in any order and more than once. The history keeps each
batch as a layer that readers put in its place (``LayeredTable``); the archive
rewrites the months a batch brings rows for (``PartitionedTable``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsignal.functions import calendar as cal
from jobsignal.operators.extract import extract_postings
from jobsignal.operators.vocabulary import Vocabulary
from jobsignal.plans import inputs
from jobsignal.plans.current_table import arrival_batches
from jobsignal.session import job_folder
from jobsignal.sinks.layers import LayeredTable
from jobsignal.sinks.versions import PartitionedTable
from jobsignal.sources import tables

TEXTS = ("company", "description", "requirements", "benefits", "how_to_apply")

# Reference SQL (DuckDB).
_CHANGED = ", ".join(f"CASE WHEN run > 1 AND {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END" for c in sorted(TEXTS))
POSTING_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT posting_id, crawled_at, {", ".join(TEXTS)} FROM postings),
n AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in TEXTS)}
      THEN 1 ELSE 0 END AS starts FROM v WINDOW w AS (PARTITION BY posting_id ORDER BY crawled_at)),
r AS (SELECT *, sum(starts) OVER (PARTITION BY posting_id ORDER BY crawled_at) AS run FROM n),
g AS (SELECT posting_id, run, min(crawled_at) AS valid_from, {", ".join(f"any_value({c}) AS {c}" for c in TEXTS)},
             count(*) AS versions FROM r GROUP BY posting_id, run)
SELECT posting_id, valid_from, lead(valid_from) OVER w AS valid_to, {", ".join(TEXTS)}, versions,
       list_filter([{_CHANGED}], lambda x: x IS NOT NULL) AS changed
FROM g WINDOW w AS (PARTITION BY posting_id ORDER BY run)
"""

MONTHLY_ARCHIVE_SQL = """
SELECT CAST(date_trunc('month', timezone('UTC', crawled_at)) AS DATE) AS month, count(DISTINCT (posting_id, crawled_at)) AS records,
       count(DISTINCT posting_id) AS postings, count(DISTINCT date_trunc('month', timezone('UTC', ingested_at))) AS batches,
       CAST(max(date_trunc('month', timezone('UTC', ingested_at))) AS DATE) AS last_batch
FROM postings GROUP BY 1
"""


def _differs(column: str, window) -> F.Column:
    return ~F.col(column).eqNullSafe(F.lag(column).over(window))


def content_runs(versions: DataFrame) -> DataFrame:
    """Runs of equal consecutive versions (posting_id, texts, crawl_times), formed from other runs.

    Runs are taken apart into versions first, so a late one splits or extends
    those that are there.
    """
    by_time = Window.partitionBy("posting_id").orderBy("crawled_at")
    starts = F.row_number().over(by_time) == 1
    for text in TEXTS:
        starts = starts | _differs(text, by_time)
    numbered = (versions.select("posting_id", F.explode("crawl_times").alias("crawled_at"), *TEXTS)
                .withColumn("_starts", starts.cast("int")).withColumn("_run", F.sum("_starts").over(by_time)))
    return (numbered.groupBy("posting_id", "_run")
            .agg(*[F.first(text).alias(text) for text in TEXTS], F.array_sort(F.collect_set("crawled_at")).alias("crawl_times"))
            .drop("_run"))


class PostingHistory:
    """Runs of equal consecutive versions of each posting, with the crawl times in each run."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = LayeredTable(spark, path, content_runs)

    def merge(self, batch: DataFrame) -> None:
        self.table.merge(content_runs(batch.select("posting_id", F.array("crawled_at").alias("crawl_times"), *TEXTS)))

    def read(self) -> DataFrame:
        """One row per run: when it held, its texts, its number of versions, and the texts that differ from the run before."""
        runs = self.table.read()
        by_time = Window.partitionBy("posting_id").orderBy("valid_from")
        first = F.row_number().over(by_time) == 1
        changed = F.array_compact(F.array(*[F.when(~first & _differs(text, by_time), F.lit(text)) for text in sorted(TEXTS)]))
        return (runs.withColumn("valid_from", F.col("crawl_times")[0])
                .select("posting_id", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), *TEXTS,
                        F.size("crawl_times").cast("bigint").alias("versions"), changed.alias("changed")))


class MonthlyArchive:
    """Extracted postings by crawl month. Each row keeps the batches that brought it, so a batch loaded again changes nothing."""

    def __init__(self, spark: SparkSession, path: str, vocab: Vocabulary, files_per_month: int = 8):
        self.table, self.vocab, self.files = PartitionedTable(spark, path, "month"), vocab, files_per_month

    def load(self, postings: DataFrame, batch) -> None:
        """Put the rows of one batch, named by a date, under the months they were crawled in."""
        rows = (extract_postings(postings, self.vocab).withColumn("batches", F.array(F.lit(batch)))
                .withColumn("month", cal.month_start("crawled_at")))
        touched = {str(r.month) for r in postings.select(cal.month_start("crawled_at").alias("month")).distinct().collect()}
        if not touched:
            return
        known = self.table.partitions(touched)
        if known is not None:
            rows = rows.unionByName(known.withColumn("month", F.col("month").cast("date")))
        content = [c for c in rows.columns if c not in ("month", "posting_id", "crawled_at", "batches")]
        once = (rows.groupBy("month", "posting_id", "crawled_at")
                .agg(*[F.first(c).alias(c) for c in content], F.array_distinct(F.flatten(F.collect_list("batches"))).alias("batches")))
        self.table.replace(once, F.pmod(F.xxhash64("posting_id"), F.lit(self.files)))

    def summary(self) -> DataFrame:
        """Per month: archived rows, postings, batches that brought rows, and the last of them."""
        rows = self.table.partitions()
        if rows is None:
            raise FileNotFoundError(self.table.path)
        per_posting = rows.groupBy(F.col("month").cast("date").alias("month"), "posting_id").agg(
            F.count(F.lit(1)).alias("n"), F.array_distinct(F.flatten(F.collect_list("batches"))).alias("batches"))
        counts = per_posting.groupBy("month").agg(F.sum("n").alias("records"), F.count(F.lit(1)).alias("postings"))
        batches = (per_posting.select("month", F.explode("batches").alias("batch")).distinct()
                   .groupBy("month").agg(F.count(F.lit(1)).alias("batches"), F.max("batch").alias("last_batch")))
        return counts.join(batches, "month")


def posting_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landing table in arrival batches, the newest first and one of them twice; returns the content history."""
    history = PostingHistory(spark, job_folder(spark, "posting_history", fresh=True))
    batches = arrival_batches(tables.postings(spark, data_dir, heavy=False))
    for batch in [*reversed(batches), *batches[:1]]:
        history.merge(batch)
    return history.read()


def monthly_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landing table month by month of arrival into an archive by crawl month; returns what each month holds."""
    postings = tables.postings(spark, data_dir)
    archive = MonthlyArchive(spark, job_folder(spark, "monthly_archive", fresh=True), inputs.vocabulary(spark, data_dir))
    arrived = cal.month_start("ingested_at")
    for row in postings.select(arrived.alias("month")).distinct().orderBy("month").collect():
        archive.load(postings.where(arrived == F.lit(row.month)), row.month)
    return archive.summary()
