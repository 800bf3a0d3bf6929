"""Rerunnable, resumable ingest of crawl files.

Each run extracts only the crawl files whose path no committed run has
processed, appends their rows and recomputes category counts over the whole
table. The layout under the job folder:

- ``files/run=<id>/``   paths the run takes on, written first;
- ``rows/run=<id>/``    the extracted rows of exactly those files;
- ``commits/run=<id>/`` a one-row marker written last.

A run counts only once its marker exists. A run stopped before that leaves
files and rows nobody reads; the next run takes the same files again under a
new id, so no file is lost or counted twice. Readers prune to committed run
partitions.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.config import DEFAULT_SALARY, SalarySettings
from jobsignal.operators.vocabulary import Vocabulary
from jobsignal.operators.demand import category_counts_from
from jobsignal.plans.insight_job import EXTRACTED_FILE_SCHEMA, extract_files
from jobsignal.session import job_folder, path_exists
from jobsignal.sources import tables


class IncrementalIngest:
    def __init__(self, spark: SparkSession, root: str, vocab: Vocabulary, taxonomy: DataFrame,
                 settings: SalarySettings = DEFAULT_SALARY):
        self.spark, self.root, self.vocab, self.taxonomy, self.settings = spark, root, vocab, taxonomy, settings

    def _path(self, part: str, run: str | None = None) -> str:
        return f"{self.root}/{part}" + (f"/run={run}" if run else "")

    def committed_runs(self) -> list[str]:
        """Ids of committed runs (one small marker row per run)."""
        if not path_exists(self.spark, self._path("commits")):
            return []
        return sorted(r.run for r in self.spark.read.parquet(self._path("commits")).select("run").collect())

    def processed_files(self) -> DataFrame:
        runs = self.committed_runs()
        if not runs:
            return self.spark.createDataFrame([], "file_path string")
        return self.spark.read.parquet(self._path("files")).where(F.col("run").isin(runs)).select("file_path")

    def table(self, also: tuple[str, ...] = ()) -> DataFrame:
        """Every committed extracted row, and those of the runs in ``also``."""
        runs = [*self.committed_runs(), *also]
        if not runs:
            return self.spark.createDataFrame([], EXTRACTED_FILE_SCHEMA)
        return self.spark.read.parquet(self._path("rows")).where(F.col("run").isin(runs)).drop("run")

    def category_counts(self) -> DataFrame:
        """Category counts as of the newest committed run."""
        return self.spark.read.parquet(self._path("category_counts", self.committed_runs()[-1]))

    def run(self, files: DataFrame, stop_before_commit: bool = False) -> str | None:
        """Process the new files among ``files``; returns the run id, or None if none was new.

        ``stop_before_commit`` leaves the run uncommitted, as a stop would.
        """
        new = files.select("file_path").join(self.processed_files(), "file_path", "left_anti").distinct()
        if new.limit(1).count() == 0:
            return None
        run = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        new.write.parquet(self._path("files", run))
        taken = self.spark.read.parquet(self._path("files", run))
        todo = files.join(taken, "file_path", "left_semi")
        extract_files(todo, self.vocab, self.settings).write.parquet(self._path("rows", run))
        if stop_before_commit:
            return run
        # Counts first: they belong to the run and are read through its commit, so a stop in between leaves both as they were.
        category_counts_from(self.table(also=(run,)), self.taxonomy).write.parquet(self._path("category_counts", run))
        self.spark.createDataFrame([(run,)], "run string").write.parquet(self._path("commits", run))
        return run


def arrival_cutoffs(files: DataFrame, batches: int = 3) -> list:
    """Up to ``batches`` crawl-quarter cutoffs splitting the files into arrival
    batches (the distinct quarters are a handful of values)."""
    quarters = [r[0] for r in files.select(F.date_trunc("quarter", "crawled_at").alias("q"))
                .distinct().orderBy("q").collect()]
    if not quarters:
        return []
    picks = {quarters[min(len(quarters) - 1, (i + 1) * len(quarters) // batches - 1)] for i in range(batches)}
    return sorted(picks)


def incremental_posting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the crawl files in three arrival batches by crawl quarter, the
    first run stopped before its commit and redone, then a last run that finds
    nothing new; returns the whole extracted table."""
    vocab = Vocabulary.from_dataframe(tables.vocab_terms(spark, data_dir))
    files = tables.crawl_files(spark, data_dir)
    ingest = IncrementalIngest(spark, job_folder(spark, "incremental_posting_job", fresh=True), vocab,
                               tables.skill_categories(spark, data_dir))
    quarter = F.date_trunc("quarter", "crawled_at")
    for i, cutoff in enumerate(arrival_cutoffs(files)):
        arrived = files.where(quarter <= F.lit(cutoff))
        if i == 0:
            ingest.run(arrived, stop_before_commit=True)
        ingest.run(arrived)
    ingest.run(files)
    return ingest.table()
