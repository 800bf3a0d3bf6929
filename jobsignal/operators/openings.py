"""How many postings are open at the same time.

A posting opens with a crawl and closes when it hasn't been crawled again for
some time. Each category's openings and closings are summed in two levels:
over the days before, and along the instants of a day. So no task holds more
than a day of one category, and intervals are never joined with days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.functions import calendar as cal
from jobsignal.operators import taxonomy as tax
from jobsignal.operators.rows import explode_elements

HOUR = 3_600_000_000  # microseconds


def posting_changes(categorised: DataFrame, open_hours: int = 720) -> DataFrame:
    """(categories, at, change) from (posting_id, crawled_at, categories): +1 when a posting opens, -1 when it closes.

    ``at`` is in microseconds. The categories of the latest version count for
    the whole life of a posting.
    """
    crawls = categorised.select("posting_id", F.unix_micros("crawled_at").alias("at"), "categories").dropDuplicates(["posting_id", "at"])
    life = Window.partitionBy("posting_id").orderBy("at")
    latest = F.last("categories").over(life.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    span = F.lit(open_hours * HOUR)
    placed = crawls.select(latest.alias("categories"), "at", F.lag("at").over(life).alias("before"), F.lead("at").over(life).alias("after"))
    opens = F.when(F.coalesce(F.col("at") - F.col("before") > span, F.lit(True)), F.struct(F.col("at"), F.lit(1).alias("change")))
    closes = F.when(F.coalesce(F.col("after") - F.col("at") > span, F.lit(True)), F.struct((F.col("at") + span).alias("at"), F.lit(-1).alias("change")))
    return placed.select("categories", F.inline(F.array_compact(F.array(opens, closes))))


def _micros(date: Column) -> Column:
    return F.unix_date(date).cast("long") * 24 * HOUR


def monthly_peaks(changes: DataFrame) -> DataFrame:
    """(month, category, peak, peak_at) from (category, at, change): the most open at once, and since when.

    Months are those of UTC. A month without changes has a row if something stays open in it.
    """
    def month_of(at: Column) -> Column:
        return F.trunc(F.date_from_unix_date(F.floor(at / F.lit(24 * HOUR)).cast("int")), "month")

    summed = changes.groupBy("category", "at").agg(F.sum("change").alias("change"))
    # The first instant of every month counts as well, as what was open before it may be the peak.
    firsts = summed.groupBy("category").agg(F.sequence(month_of(F.min("at")), month_of(F.max("at")), F.expr("interval 1 month")).alias("months")) \
        .select("category", F.explode(F.transform("months", _micros)).alias("at"), F.lit(0).cast("long").alias("change"))
    instants = summed.union(firsts).groupBy("category", "at").agg(F.sum("change").alias("change")) \
        .withColumn("day", F.floor(F.col("at") / F.lit(24 * HOUR)))

    days = instants.groupBy("category", "day").agg(F.sum("change").alias("net"))
    earlier = Window.partitionBy("category").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    base = days.select("category", "day", F.coalesce(F.sum("net").over(earlier), F.lit(0)).alias("base"))
    within = Window.partitionBy("category", "day").orderBy("at")
    counts = instants.withColumn("so_far", F.sum("change").over(within)).join(base, ["category", "day"]) \
        .select("category", "at", (F.col("base") + F.col("so_far")).alias("open"))
    peaks = counts.groupBy(month_of(F.col("at")).alias("month"), "category").agg(F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("top"))
    return peaks.where("top.open > 0").select("month", "category", F.col("top.open").alias("peak"), F.timestamp_micros(-F.col("top.before")).alias("peak_at"))


def open_postings_over_time(tagged: DataFrame, taxonomy: DataFrame, open_hours: int = 720) -> DataFrame:
    """The most postings of each skill category open at one time, per month.

    ``tagged`` has posting_id, crawled_at and skills. A posting is open from a
    crawl until ``open_hours`` after its last one; a longer gap between two
    crawls closes it in between. It counts once in each of its categories.
    """
    categories = tax.categories_of(F.col("skills"), tax.category_map(taxonomy))
    changes = posting_changes(tagged.select("posting_id", "crawled_at", categories.alias("categories")), open_hours)
    return monthly_peaks(explode_elements(changes, "categories", "category", keep=["at", "change"]))
