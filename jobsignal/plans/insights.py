"""Graph and pattern-mining queries over the skill co-occurrence structure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsignal.operators import demand as demand_ops
from jobsignal.operators import graph, mining, tagging
from jobsignal.operators.history import latest_versions
from jobsignal.plans import inputs
from jobsignal.plans.demand import skill_cooccurrence
from jobsignal.sources import tables


def _counts_and_pairs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Skill counts and co-occurrence counts, from tagging the postings once."""
    tagged = tagging.tag_family(tables.postings(spark, data_dir), inputs.vocabulary(spark, data_dir), "skills")
    return demand_ops.skill_and_pair_counts(tagged, materialise=True)


def skill_graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.pagerank(skill_cooccurrence(spark, data_dir))


def skill_communities(spark: SparkSession, data_dir: str, min_pairs: int = 50) -> DataFrame:
    counts, pairs = _counts_and_pairs(spark, data_dir)
    return graph.connected_components(counts.select("skill"), pairs, min_pairs)


def uncategorised_skill_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, pairs = _counts_and_pairs(spark, data_dir)
    labelled = demand_ops.label_skills(counts, tables.skill_categories(spark, data_dir))
    return graph.category_suggestions(labelled, pairs)


def skill_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = inputs.vocabulary(spark, data_dir)
    current = latest_versions(tagging.tag_family(tables.postings(spark, data_dir), vocab, "skills"))
    return mining.association_rules(current)


def new_term_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab = inputs.vocabulary(spark, data_dir)
    known = sorted({t.term.strip().lower() for f in vocab.families for t in vocab.family(f)})
    return mining.frequent_unknown_tokens(tables.postings(spark, data_dir), known)
