"""Mixing sources to target weights by proportionate-fair scheduling.

Documents of each source are cut into blocks. A source that holds ``w`` of
``q`` weight parts may place its block ``j`` from slot ``floor(j q / w)`` on
and must have placed it by slot ``ceil((j + 1) q / w)``; in every slot the
released block with the earliest deadline goes next. At every point of the
mix each source is then less than one block away from its share.

The schedule repeats every ``q`` slots, so one period, whose size depends on
the weights alone, is computed when the plan is built and every block finds
its slot by arithmetic. All rows stay: when a source has run out, its slots
are empty and the others go on in their proportions.
"""

from __future__ import annotations

import heapq
from math import gcd

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.llm.common import column, free_name, id_key


def schedule(parts: dict) -> list:
    """One period: the source of each slot, for whole-number weight parts."""
    common = gcd(*parts.values()) if parts else 1
    weight = {s: w // common for s, w in parts.items()}
    period = sum(weight.values())
    order = {s: i for i, s in enumerate(sorted(weight, key=lambda s: (s is None, str(s))))}
    waiting = [(0, order[s], 0, s) for s in weight]  # release slot, tie order, block, source
    heapq.heapify(waiting)
    ready: list = []
    slots = []
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, tie, block, source = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(block + 1) * period // weight[source]), tie, block, source))
        _, tie, block, source = heapq.heappop(ready)
        slots.append(source)
        if block + 1 < weight[source]:
            heapq.heappush(waiting, ((block + 1) * period // weight[source], tie, block + 1, source))
    return slots


def tempered_parts(counts: dict, exponent: float = 0.5, parts: int = 1_000) -> dict:
    """Weight parts in proportion to ``count ** exponent``; at least one each.

    An exponent below 1 gives small sources more than their share of rows.
    """
    total = sum(n ** exponent for n in counts.values()) or 1.0
    return {s: max(1, round(parts * n ** exponent / total)) for s, n in counts.items()}


def _key(source) -> str:
    return "" if source is None else f"={source}"


def source_counts(docs: DataFrame, source_col: str = "source") -> dict:
    """Rows of each source; one number per source is all that the schedule needs to know of the table."""
    return {r["s"]: r["count"] for r in docs.groupBy(column(source_col).alias("s")).count().collect()}


def mix_sources(docs: DataFrame, weights: dict | None = None, block_rows: int = 64, id_col="doc_id",
                source_col="source", buckets: int | None = None) -> DataFrame:
    """All rows of ``docs`` plus ``mix_slot`` (long), ``mix_block`` (the source's block) and ``mix_place``.

    Ordering by (mix_slot, mix_place) gives the mix. ``weights`` maps each
    source to whole-number parts; None weighs sources by the square root of
    their size. NULL is a source of its own. A source without a weight is an
    error. Within a source, documents come in the order of a hash of their
    id, rows with equal ids in any order. Added columns get a trailing
    underscore where ``docs`` has the name already. An empty table stays
    empty.
    """
    spark = docs.sparkSession
    counts = source_counts(docs, source_col)
    weights = tempered_parts(counts) if weights is None else weights
    if missing := [s for s in counts if s not in weights]:
        raise ValueError(f"sources without a weight: {missing[:5]}")
    if any(int(w) != w or w <= 0 for w in weights.values()):
        raise ValueError("weights are positive whole numbers")
    slots = schedule({s: int(weights[s]) for s in counts})
    places: dict = {s: [] for s in counts}
    for slot, source in enumerate(slots):
        places[source].append(slot)
    plan = spark.createDataFrame([(_key(s), p) for s, p in places.items()], "s string, slots array<int>")

    # Number each source's rows without gathering a source in one task: rows
    # are numbered within hash buckets, and buckets start where the ones
    # before them end.
    buckets = buckets or max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))
    source = id_key(column(source_col))
    shuffled = F.xxhash64(column(id_col))
    bucket = F.pmod(shuffled, F.lit(buckets)).alias("bucket")
    row = free_name(docs, "row")
    keyed = docs.select(F.struct(*[column(c) for c in docs.columns]).alias(row), source.alias("s"), bucket,
                        shuffled.alias("shuffled"))
    sizes = docs.select(source.alias("s"), bucket).groupBy("s", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("s").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    # The plan joins these narrow rows, not the documents, so it is never broadcast and a large source stays spread.
    starts = sizes.select("s", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")).join(plan, "s")
    inside = Window.partitionBy("s", "bucket").orderBy("shuffled")
    numbered = keyed.withColumn("nth", F.row_number().over(inside) - 1)
    joined = numbered.join(starts, ["s", "bucket"])
    nth = F.col("start") + F.col("nth")
    block = F.floor(nth / F.lit(block_rows))
    size = F.size("slots")
    slot = F.floor(block / size) * F.lit(len(slots)) + F.element_at("slots", (F.pmod(block, size) + 1).cast("int"))
    names = {n: free_name(docs, n) for n in ("mix_slot", "mix_block", "mix_place")}
    return joined.select(*[F.col(row).getField(c).alias(c) for c in docs.columns],
                         slot.cast("long").alias(names["mix_slot"]), block.cast("long").alias(names["mix_block"]),
                         F.pmod(nth, F.lit(block_rows)).cast("int").alias(names["mix_place"]))


def in_mix_order(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` alone, range-partitioned and sorted so that files written from them follow the mix."""
    mixed = mix_sources(docs, **options)
    slot, _, place = mixed.columns[-3:]
    return mixed.repartitionByRange(slot, place).sortWithinPartitions(slot, place).select(*[column(c) for c in docs.columns])
