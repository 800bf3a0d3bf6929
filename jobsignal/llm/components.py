"""Connected components of a link table, in Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.common import written

MAX_ROUNDS = 60


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b) that is not its component's smallest node.

    Alternates two steps until nothing moves: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Both keep
    the components as they are and shorten paths, so the number of rounds
    grows with the logarithm of the longest path. Smallest neighbours are
    found by aggregation, which combines before it shuffles; a hub with very
    many neighbours meets them in a join whose partitions Spark can split.
    Each round starts from a written table.
    """
    def oriented(df):
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()

    edges = written(oriented(links), "links")
    state = None
    for _ in range(MAX_ROUNDS):
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        wide = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        wide = wide.where("a <> b").distinct()
        lowest = wide.groupBy("a").agg(F.min("b").alias("m"))
        narrow = wide.join(lowest, "a")
        moved = narrow.select(F.col("b").alias("a"), F.col("m").alias("b")).union(narrow.select("a", F.col("m").alias("b")))
        edges = written(moved.where("a <> b").distinct(), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
    raise RuntimeError(f"components still change after {MAX_ROUNDS} rounds")
