"""The skill co-occurrence graph: centrality, communities, category hints.

Nodes are skills and edges are co-occurrence counts, so the graph is bounded
by the vocabulary whatever the number of postings. The iterative algorithms
run as DataFrame joins and aggregations; every few iterations the state is
checkpointed to the shared checkpoint folder, which cuts the lineage so a
lost executor recomputes at most one stretch of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.session import checkpointed

CHECKPOINT_EVERY = 5


def undirected_edges(cooccurrence: DataFrame, min_weight: int = 1) -> DataFrame:
    """(src, dst, w) in both directions from (skill_a, skill_b, postings)."""
    e = cooccurrence.where(F.col("postings") >= min_weight)
    return (e.select(F.col("skill_a").alias("src"), F.col("skill_b").alias("dst"), F.col("postings").alias("w"))
            .unionByName(e.select(F.col("skill_b").alias("src"), F.col("skill_a").alias("dst"),
                                  F.col("postings").alias("w"))))


def pagerank(cooccurrence: DataFrame, damping: float = 0.85, tol: float = 1e-10,
             max_iter: int = 300) -> DataFrame:
    """Weighted PageRank: r(v) = (1-d)/V + d * sum_u r(u) w(u,v) / W(u).

    Power iteration from the uniform vector until the largest change is below
    ``tol``; the graph has no dangling node (every node has an edge), so the
    ranks stay a probability vector.
    """
    edges = undirected_edges(cooccurrence)
    out_w = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    transition = (edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("_W")).alias("p"))
                  .transform(checkpointed))
    nodes = transition.select(F.col("src").alias("skill")).distinct().transform(checkpointed)
    n = nodes.count()
    if n == 0:
        return nodes.select("skill", F.lit(None).cast("double").alias("rank"))
    ranks = nodes.select("skill", F.lit(1.0 / n).alias("rank"))
    base = (1.0 - damping) / n
    done = 0
    while done < max_iter:
        prev = ranks
        for _ in range(CHECKPOINT_EVERY):
            contrib = (transition.join(ranks.withColumnRenamed("skill", "src"), "src")
                       .groupBy(F.col("dst").alias("skill")).agg(F.sum(F.col("rank") * F.col("p")).alias("_s")))
            ranks = (nodes.join(contrib, "skill", "left")
                     .select("skill", (F.lit(base) + F.lit(damping) * F.coalesce("_s", F.lit(0.0))).alias("rank")))
        ranks = ranks.transform(checkpointed)
        done += CHECKPOINT_EVERY
        delta = (ranks.join(prev.withColumnRenamed("rank", "_prev"), "skill")
                 .agg(F.max(F.abs(F.col("rank") - F.col("_prev")))).first()[0])
        if delta is not None and delta < tol:
            return ranks
    raise RuntimeError(f"ranks still change by {delta} after {done} iterations")


def connected_components(nodes: DataFrame, cooccurrence: DataFrame, min_weight: int) -> DataFrame:
    """(skill, component, size): component is the smallest skill of its component.

    Min-label propagation over the thresholded edges until no label changes.
    """
    edges = undirected_edges(cooccurrence, min_weight).select("src", "dst").transform(checkpointed)
    labels = nodes.select("skill", F.col("skill").alias("component")).distinct().transform(checkpointed)
    while True:
        moved = (edges.join(labels.withColumnRenamed("skill", "src"), "src")
                 .groupBy(F.col("dst").alias("skill")).agg(F.min("component").alias("_m")))
        updated = (labels.join(moved, "skill", "left")
                   .select("skill", F.least("component", F.coalesce("_m", F.col("component"))).alias("component"))
                   .transform(checkpointed))
        changed = (updated.join(labels.withColumnRenamed("component", "_old"), "skill")
                   .where(F.col("component") != F.col("_old")).limit(1).count())
        labels = updated
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("skill", "component", "size")


def category_suggestions(labelled: DataFrame, cooccurrence: DataFrame) -> DataFrame:
    """For each skill without category: the category its co-occurring skills score highest."""
    cats = labelled.select(F.col("skill").alias("dst"), F.col("category").alias("_cat"))
    uncategorised = labelled.where(F.col("category").isNull()).select(F.col("skill").alias("src"))
    scores = (undirected_edges(cooccurrence).join(uncategorised, "src", "left_semi")
              .join(cats.where(F.col("_cat").isNotNull()), "dst")
              .groupBy(F.col("src").alias("skill"), F.col("_cat").alias("category"))
              .agg(F.sum("w").cast("bigint").alias("score"))
              .where(F.col("score") > 0))
    best = Window.partitionBy("skill").orderBy(F.desc("score"), F.asc("category"))
    return (scores.withColumn("_r", F.row_number().over(best)).where(F.col("_r") == 1)
            .select("skill", "category", "score"))
