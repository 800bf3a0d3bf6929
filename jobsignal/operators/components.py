"""Connected components of a link table of any size.

Every node points to the smallest node it has heard of. A round passes these
on along the links and then lets each node point where the node it points to
does, which halves long chains, so that the number of rounds grows with the
logarithm of the longest path. Each round starts from a written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.session import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b), root being the smallest node of its component."""
    both = stored(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "components/links")
    nearest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
    roots = stored(nearest.select("node", F.least("node", "root").alias("root")), "components/roots")
    while True:
        heard = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("heard"))
        passed = roots.join(heard, "node").select("node", F.least("root", "heard").alias("via"), F.col("root").alias("old"))
        further = roots.select(F.col("node").alias("via"), F.col("root").alias("beyond"))
        moved = stored(passed.join(further, "via").select("node", F.least("via", "beyond").alias("root"), "old"), "components/roots")
        if moved.where("root <> old").isEmpty():
            return moved.select("node", "root")
        roots = moved.select("node", "root")
