"""How many employers ask for one skill, another, or both, over any range of days.

Each crawl day keeps one theta sketch of its employers per skill. Sketches of
several days can be united, and those of two skills intersected or
subtracted, so a question about any range reads a few small rows per day and
never the postings. A sketch holds up to 16,384 employers exactly and
estimates larger numbers within about one per cent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.functions import calendar as cal
from jobsignal.operators.companies import with_company_key
from jobsignal.operators.rows import explode_elements
from jobsignal.operators.tagging import tag_family
from jobsignal.operators.vocabulary import Vocabulary
from jobsignal.plans import inputs
from jobsignal.session import job_folder
from jobsignal.sinks.versions import PartitionedTable
from jobsignal.sources import tables

SIZE = 14  # logarithm of the number of employers that a sketch holds


class SkillAudience:
    """Stored sketches of the employers that ask for each skill, by crawl day."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = PartitionedTable(spark, path, "day")

    def summarise(self, postings: DataFrame, vocab: Vocabulary) -> None:
        """Store the days that ``postings`` holds, which must be complete; a day stored before is replaced."""
        tagged = tag_family(postings, vocab, "skills", keep=("company", "crawled_at"))
        dated = with_company_key(tagged).select(cal.utc_date("crawled_at").alias("day"), "company_key", "skills")
        asked = explode_elements(dated, "skills", "skill", keep=["day", "company_key"])
        self.table.replace(asked.groupBy("day", "skill").agg(F.theta_sketch_agg("company_key", SIZE).alias("employers")))

    def overlaps(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """(skill_a, skill_b, only_a, only_b, both) for all pairs of skills asked for from ``first`` to ``last``, both included."""
        days = self.table.partitions()
        if days is None:
            raise FileNotFoundError(self.table.path)
        day = F.col("day").cast("date")
        for bound, inside in ((first, day >= F.lit(first)), (last, day <= F.lit(last))):
            days = days.where(inside) if bound else days
        skills = days.groupBy("skill").agg(F.theta_union_agg("employers", SIZE).alias("employers"))
        # Each skill names its partners, at most the skills of the vocabulary.
        partners = days.groupBy().agg(F.collect_set("skill").alias("all"))
        named = skills.select(F.col("skill").alias("skill_a"), F.col("employers").alias("a"), F.lit(1).alias("k")) \
            .join(partners.withColumn("k", F.lit(1)), "k").select("skill_a", "a", F.explode("all").alias("skill_b")).where("skill_a < skill_b")
        pairs = named.join(skills.select(F.col("skill").alias("skill_b"), F.col("employers").alias("b")), "skill_b")

        def size(sketch) -> F.Column:
            return F.theta_sketch_estimate(sketch).cast("double")

        return pairs.select("skill_a", "skill_b", size(F.theta_difference("a", "b")).alias("only_a"), size(F.theta_difference("b", "a")).alias("only_b"),
                            size(F.theta_intersection("a", "b")).alias("both"))


def skill_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employers asking for one skill but not another, or for both, over all days."""
    audience = SkillAudience(spark, job_folder(spark, "skill_audience", fresh=True))
    audience.summarise(tables.postings(spark, data_dir), inputs.vocabulary(spark, data_dir))
    return audience.overlaps()
