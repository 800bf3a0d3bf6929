"""Demand aggregations over tagged postings.

Every count here groups by a term, category or bucket, whose number of
distinct values is bounded by the vocabulary, so partial (map-side)
aggregation collapses each task's rows before the shuffle and a hot term or
employer cannot skew the reduce side. Nothing is de-duplicated unless stated:
the landing table has no key, so repeats count again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.config import FAMILIES
from jobsignal.operators import taxonomy as tax
from jobsignal.operators.rows import explode_elements, inline_elements, where_computed
from jobsignal.session import checkpointed

KEY = ("posting_id", "crawled_at")


def explode_skills(tagged: DataFrame, keep=KEY) -> DataFrame:
    """One row per row and skill; rows with [] vanish.

    ``explode_outer`` then a NULL filter keeps the tag array computed once;
    a plain ``explode`` lets Catalyst inline the tagger into the generator.
    """
    return explode_elements(tagged, "skills", "skill", keep=keep)


def skill_counts(exploded: DataFrame) -> DataFrame:
    return exploded.groupBy("skill").agg(F.count(F.lit(1)).alias("postings"))


def label_skills(counts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Each counted skill with its category by exact key, NULL when absent."""
    return tax.label(counts, taxonomy).select("skill", "postings", "category")


def categorised_only(labelled: DataFrame) -> DataFrame:
    return labelled.where(F.col("category").isNotNull())


def category_counts(categorised: DataFrame) -> DataFrame:
    """Posting-skill pairs per category: two skills of one category add 2."""
    return categorised.groupBy("category").agg(F.sum("postings").cast("bigint").alias("mentions"))


def category_counts_from(tagged: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """category_counts over any table with a skills column."""
    counts = skill_counts(explode_skills(tagged, keep=()))
    return category_counts(categorised_only(label_skills(counts, taxonomy)))


def skill_ranking(counts: DataFrame) -> DataFrame:
    """Skills ranked by postings descending, then skill; distinct ranks, no limit.

    The input has one row per vocabulary skill at most, so the single ordered
    window partition is bounded by the vocabulary size.
    """
    order = Window.orderBy(F.desc("postings"), F.asc("skill"))
    return counts.withColumn("rank", F.row_number().over(order).cast("int")).orderBy("rank")


def salary_distribution(buckets: DataFrame, column="salary_buckets") -> DataFrame:
    return (explode_elements(buckets, column, "bucket")
            .groupBy("bucket").agg(F.count(F.lit(1)).alias("postings")))


def tag_counts(mentions: DataFrame) -> DataFrame:
    """Rows per (family, term) of a term-mention table."""
    return mentions.groupBy("family", "term").agg(F.count(F.lit(1)).alias("postings"))


def tag_counts_rollup(mentions: DataFrame) -> DataFrame:
    """Mentions per (family, term), per family (term NULL) and in total (both NULL)."""
    return mentions.rollup("family", "term").agg(F.count(F.lit(1)).alias("mentions"))


def skill_rank_in_category(categorised: DataFrame) -> DataFrame:
    """Rank within category: 1 + skills of the category with strictly more postings."""
    w = Window.partitionBy("category").orderBy(F.desc("postings"))
    return categorised.select("category", "skill", "postings", F.rank().over(w).cast("int").alias("rank"))


def family_coverage(extracted: DataFrame, fields=FAMILIES + ("salary_buckets",)) -> DataFrame:
    """Share of rows with a non-empty array, per array column, in one pass."""
    sums = extracted.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.sum(F.when(F.size(f) > 0, 1).otherwise(0)).alias(f) for f in fields],
    )
    stacked = sums.select(
        "_total",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("bigint").alias("covered"))
                            for f in fields])).alias("_c"),
    )
    return stacked.select(
        "_c.field", F.coalesce("_c.covered", F.lit(0).cast("bigint")).alias("covered"),
        F.col("_total").alias("total"),
        (F.coalesce("_c.covered", F.lit(0)) / F.col("_total")).cast("double").alias("share"),
    )


def ordered_pairs(arr: Column) -> Column:
    """array<struct<a, b>> of every unordered pair of distinct elements, a < b.

    Pairs are built inside the row, so their number is bounded by the square
    of the vocabulary size, not by any group of rows.
    """
    n = F.size(arr)
    return F.flatten(F.transform(arr, lambda x, i: F.transform(
        F.slice(arr, i + 2, F.greatest(n - i - 1, F.lit(0))),
        lambda y: F.struct(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")))))


def skill_and_pair_counts(tagged: DataFrame, column="skills", materialise: bool = False):
    """(skill counts, co-occurrence counts) from one aggregation of the tagged rows.

    Each row yields its skills, each paired with NULL, and its skill pairs.
    With ``materialise`` the aggregate (at most vocabulary-squared rows) is
    checkpointed, so plans that join both results several times still tag
    the postings once.
    """
    arr = F.col(column)
    singles = F.transform(arr, lambda x: F.struct(x.alias("a"), F.lit(None).cast("string").alias("b")))
    both = (inline_elements(tagged, F.concat(singles, ordered_pairs(arr)), "a")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("postings")))
    if materialise:
        both = checkpointed(both)
    counts = where_computed(both, F.col("b").isNull()).select(F.col("a").alias("skill"), "postings")
    pairs = where_computed(both, F.col("b").isNotNull() & (F.col("a") != F.col("b"))).select(
        F.col("a").alias("skill_a"), F.col("b").alias("skill_b"), "postings")
    return counts, pairs


def skill_cooccurrence(tagged: DataFrame, column="skills") -> DataFrame:
    return (
        inline_elements(tagged, ordered_pairs(F.col(column)), "a")
        .where(F.col("a") != F.col("b"))
        .groupBy(F.col("a").alias("skill_a"), F.col("b").alias("skill_b"))
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def language_framework_pairs(extracted: DataFrame) -> DataFrame:
    pairs = F.flatten(F.transform("languages", lambda lang: F.transform(
        "frameworks", lambda fw: F.struct(lang.alias("language"), fw.alias("framework")))))
    return (inline_elements(extracted, pairs, "language")
            .groupBy("language", "framework").agg(F.count(F.lit(1)).alias("postings")))


def category_salary_matrix(extracted: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Rows per (category, bucket): each row's distinct categories x its buckets."""
    cmap = tax.category_map(taxonomy)
    cats = tax.categories_of(F.col("skills"), cmap)
    pairs = F.flatten(F.transform(cats, lambda c: F.transform(
        "salary_buckets", lambda b: F.struct(c.alias("category"), b.alias("bucket")))))
    return (inline_elements(extracted, pairs, "category")
            .groupBy("category", "bucket").agg(F.count(F.lit(1)).alias("postings")))


def skill_salary_profile(extracted: DataFrame) -> DataFrame:
    """Per skill: rows naming it with a salary, mean lowest and highest bucket."""
    return (
        explode_elements(
            extracted.select(F.when(F.size("salary_buckets") > 0, F.col("skills")).alias("_skills"),
                             F.array_min("salary_buckets").alias("_lo"), F.array_max("salary_buckets").alias("_hi")),
            "_skills", "skill", keep=["_lo", "_hi"])
        .groupBy("skill")
        .agg(F.count(F.lit(1)).alias("postings"),
             F.avg("_lo").cast("double").alias("avg_low"), F.avg("_hi").cast("double").alias("avg_high"))
    )


def term_salary_profile(extracted: DataFrame, families=("frameworks", "languages")) -> DataFrame:
    """Per (family, term): rows naming it with a salary, mean lowest and highest bucket."""
    def labelled(family):
        return lambda t: F.struct(F.lit(family).alias("family"), t.alias("term"))

    terms = F.concat(*[F.transform(F.col(f), labelled(f)) for f in families])
    rows = extracted.select(F.when(F.size("salary_buckets") > 0, terms).alias("_terms"),
                            F.array_min("salary_buckets").alias("_lo"), F.array_max("salary_buckets").alias("_hi"))
    return (
        inline_elements(rows, "_terms", "term", keep=["_lo", "_hi"])
        .groupBy("family", "term")
        .agg(F.count(F.lit(1)).alias("postings"),
             F.avg("_lo").cast("double").alias("avg_low"), F.avg("_hi").cast("double").alias("avg_high"))
    )
