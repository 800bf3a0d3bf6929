"""Category demand kept up to date batch by batch.

A batch stores its newest version of each posting, with the skills that have a
category, and what it changed: the posting-skill pairs that came and went per
category. It looks up earlier versions of its own postings only, and adds the
changes to the totals before it instead of counting again.

Postings, changes and totals are written per batch, the totals last, and are
worked out from earlier batches alone. So a batch that was stopped, or is
loaded again, is written anew with the same result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsignal.functions import calendar as cal
from jobsignal.operators import taxonomy as tax
from jobsignal.operators.history import latest_versions
from jobsignal.operators.tagging import tag_family
from jobsignal.operators.vocabulary import Vocabulary
from jobsignal.plans import inputs
from jobsignal.session import job_folder
from jobsignal.sinks.versions import PartitionedTable
from jobsignal.sources import tables


class CategoryTotals:
    """Batches are named by a date and loaded in that order; one may be loaded again."""

    def __init__(self, spark: SparkSession, path: str, vocab: Vocabulary, taxonomy: DataFrame):
        self.postings, self.totals = PartitionedTable(spark, f"{path}/postings", "batch"), PartitionedTable(spark, f"{path}/totals", "batch")
        self.vocab, self.categories = vocab, tax.category_map(taxonomy)

    @staticmethod
    def _before(table: PartitionedTable, batch: dt.date) -> DataFrame | None:
        rows = table.partitions()
        return None if rows is None else rows.withColumn("batch", F.col("batch").cast("date")).where(F.col("batch") < F.lit(batch))

    def load(self, rows: DataFrame, batch: dt.date) -> None:
        """Add the landing rows of one batch."""
        tagged = latest_versions(tag_family(rows, self.vocab, "skills"))
        named = F.transform("skills", lambda skill: F.struct(F.try_element_at(self.categories, skill).alias("category"), skill.alias("skill")))
        self.postings.replace(tagged.select("posting_id", "crawled_at", F.filter(named, lambda pair: pair["category"].isNotNull()).alias("pairs"),
                                            F.lit(batch).alias("batch")))
        stored = self.postings.partitions({str(batch)}).select("posting_id", "crawled_at", "pairs", F.lit(True).alias("new"))
        earlier = self._before(self.postings, batch)
        if earlier is not None:
            known = earlier.select("posting_id", "crawled_at", "pairs", F.lit(False).alias("new")).join(stored.select("posting_id"), "posting_id", "left_semi")
            stored = stored.unionByName(known)
        # Of two versions with the same crawl time, the known one stays.
        known_at = F.when(~F.col("new"), F.col("crawled_at"))
        versions = stored.groupBy("posting_id").agg(F.max_by("pairs", F.struct("crawled_at", ~F.col("new"))).alias("after"),
                                                    F.max_by("pairs", known_at).alias("before"))
        after, before = F.col("after"), F.coalesce("before", F.filter("after", lambda pair: F.lit(False)))

        def signed(pairs, sign):
            return F.transform(pairs, lambda pair: F.struct(pair["category"].alias("category"), F.lit(sign).alias("sign")))

        changes = versions.select(F.explode(F.concat(signed(F.array_except(after, before), 1), signed(F.array_except(before, after), -1))).alias("change"))
        counted = changes.groupBy("change.category").agg(F.count_if(F.col("change.sign") > 0).alias("added"), F.count_if(F.col("change.sign") < 0).alias("removed"))
        totals = self._before(self.totals, batch)
        if totals is not None:
            last = totals.withColumn("place", F.row_number().over(Window.partitionBy("category").orderBy(F.desc("batch")))).where("place = 1")
            counted = counted.join(last.select("category", "mentions"), "category", "full").na.fill(0)
        else:
            counted = counted.withColumn("mentions", F.lit(0).cast("long"))
        self.totals.replace(counted.where("mentions > 0 or added > 0").select(
            "category", "added", "removed", (F.col("mentions") + F.col("added") - F.col("removed")).alias("mentions"), F.lit(batch).alias("batch")))

    def read(self) -> DataFrame:
        """(batch, category, added, removed, mentions) of every batch."""
        rows = self.totals.partitions()
        if rows is None:
            raise FileNotFoundError(self.totals.path)
        return rows.select(F.col("batch").cast("date").alias("batch"), "category", "added", "removed", "mentions")


def maintained_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landing table loaded month by month of arrival; what each month changed in the demand per category."""
    landing = tables.postings(spark, data_dir)
    month = cal.month_start("ingested_at")
    totals = CategoryTotals(spark, job_folder(spark, "maintained_counts", fresh=True), inputs.vocabulary(spark, data_dir), tables.skill_categories(spark, data_dir))
    for (batch,) in sorted(landing.select(month).distinct().collect()):
        totals.load(landing.where(month == F.lit(batch)), batch)
    return totals.read()
