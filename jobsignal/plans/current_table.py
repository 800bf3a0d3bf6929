"""The current-postings table: each posting's latest crawled version, upserted.

A merge looks up by keys and crawl times alone what the batch brings that the
table hasn't seen, extracts only versions that become the latest, and writes
one row per posting as a layer of its own (``LayeredTable``), so what it
writes grows with the batch and not with the table. A late, older version
leaves just its crawl time there. Readers take each
posting's latest version from all layers. Every row keeps the set of crawl
times seen, so ``versions`` counts distinct crawls across merges, and merging
the same rows again, or an older version late, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.config import DEFAULT_SALARY, SalarySettings
from jobsignal.operators.extract import extract_postings
from jobsignal.operators.vocabulary import Vocabulary
from jobsignal.plans.incremental import arrival_cutoffs
from jobsignal.session import job_folder, stored
from jobsignal.sinks.layers import LayeredTable
from jobsignal.sources import tables

CURRENT_COLUMNS = ("posting_id", "crawled_at", "company", "frameworks", "languages", "design_patterns",
                   "skills", "salary_buckets")


def latest_versions(rows: DataFrame) -> DataFrame:
    """The latest row of each posting, with all crawl times seen of it."""
    rest = [c for c in CURRENT_COLUMNS if c not in ("posting_id", "crawled_at")]
    return (rows.groupBy("posting_id")
            .agg(F.max(F.struct("crawled_at", *rest)).alias("latest"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("crawl_times")))).alias("crawl_times"))
            .select("posting_id", "latest.*", "crawl_times"))


class CurrentPostingsTable:
    def __init__(self, spark: SparkSession, path: str, vocab: Vocabulary, settings: SalarySettings = DEFAULT_SALARY):
        self.table = LayeredTable(spark, path, latest_versions)
        self.vocab, self.settings = vocab, settings

    def read(self) -> DataFrame:
        """One row per posting_id with its latest version and version count."""
        return self.table.read().select(*CURRENT_COLUMNS, F.size("crawl_times").cast("bigint").alias("versions"))

    def _unseen(self, batch: DataFrame) -> DataFrame:
        """(posting_id, crawled_at, crawl_times, is_latest) of postings with crawls that the table lacks."""
        seen = batch.groupBy("posting_id").agg(F.max("crawled_at").alias("crawled_at"), F.array_sort(F.collect_set("crawled_at")).alias("crawl_times"))
        if not self.table.layers():
            return seen.withColumn("is_latest", F.lit(True))
        known = self.table.read().select("posting_id", F.col("crawled_at").alias("known_at"), F.col("crawl_times").alias("known_times"))
        return (seen.join(known, "posting_id", "left")
                .where(F.col("known_at").isNull() | (F.size(F.array_except("crawl_times", "known_times")) > 0))
                .select("posting_id", "crawled_at", "crawl_times", (F.col("known_at").isNull() | (F.col("crawled_at") > F.col("known_at"))).alias("is_latest")))

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch of landing rows (postings schema)."""
        unseen = stored(self._unseen(batch), "current_postings/unseen")
        # A batch often lies in few files, so the texts to extract are shuffled, which deals them out to all tasks.
        taken = unseen.where("is_latest").select("posting_id", "crawled_at").hint("shuffle_hash")
        latest = batch.join(taken, ["posting_id", "crawled_at"], "left_semi")
        extracted = extract_postings(latest, self.vocab, self.settings).withColumn("crawl_times", F.array("crawled_at"))
        # Rows with crawl times only sort before the extracted row of the same version, since NULLs come first.
        self.table.merge(latest_versions(extracted.unionByName(unseen.drop("is_latest"), allowMissingColumns=True)))

    def compact(self) -> None:
        """Bring all layers into one, so that readers have nothing to resolve."""
        self.table.compact()


def arrival_batches(postings: DataFrame) -> list[DataFrame]:
    """The landing table in up to three batches by quarter of arrival, earliest first."""
    quarter = F.date_trunc("quarter", "ingested_at")
    cutoffs = arrival_cutoffs(postings.select(F.col("ingested_at").alias("crawled_at")))
    return [postings.where((quarter <= F.lit(until)) if since is None else (quarter > F.lit(since)) & (quarter <= F.lit(until)))
            for since, until in zip([None, *cutoffs], cutoffs)]


def current_postings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landing table in three batches by arrival quarter, then merge
    the first batch again (a rerun); returns the resulting table."""
    table = CurrentPostingsTable(spark, job_folder(spark, "current_postings", fresh=True), Vocabulary.from_dataframe(tables.vocab_terms(spark, data_dir)))
    batches = arrival_batches(tables.postings(spark, data_dir))
    for batch in [*batches, *batches[:1]]:
        table.merge(batch)
    return table.read()
