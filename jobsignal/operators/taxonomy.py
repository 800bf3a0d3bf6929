"""The skill-to-category table: checking it and looking categories up.

The taxonomy is a configuration table of fixed size. Lookups join it by exact
key (case, spaces and Unicode form count); a key repeated with one category
counts once, and a key with two categories is rejected before any count uses
it, since it would double-count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



class ConflictingTaxonomyError(ValueError):
    """A skill key maps to more than one category."""


def validate_taxonomy(taxonomy: DataFrame, vocab: DataFrame) -> DataFrame:
    """One row per distinct key: copies, sorted categories, conflicting, reachable.

    reachable: some skills-family term equals the key exactly.
    """
    skill_terms = vocab.where(F.col("family") == "skills").select(F.col("term").alias("skill")).distinct()
    return (
        taxonomy.groupBy("skill")
        .agg(F.count(F.lit(1)).alias("copies"),
             F.array_sort(F.collect_set("category")).alias("categories"))
        .join(skill_terms.withColumn("reachable", F.lit(True)), "skill", "left")
        .select("skill", "copies", "categories",
                (F.size("categories") > 1).alias("conflicting"),
                F.coalesce("reachable", F.lit(False)).alias("reachable"))
    )


def check_taxonomy(taxonomy: DataFrame) -> DataFrame:
    """The distinct taxonomy rows; raises if a key has two categories."""
    distinct_rows = taxonomy.select("skill", "category").distinct()
    conflicts = (distinct_rows.groupBy("skill").count().where(F.col("count") > 1)
                 .select("skill").limit(5).collect())
    if conflicts:
        keys = ", ".join(repr(r.skill) for r in conflicts)
        raise ConflictingTaxonomyError(f"taxonomy maps these skills to several categories: {keys}")
    return distinct_rows


def label(df: DataFrame, taxonomy: DataFrame, skill_col: str = "skill") -> DataFrame:
    """Left-join the category of each row's skill; a miss gives NULL."""
    lookup = check_taxonomy(taxonomy).withColumnRenamed("skill", skill_col)
    return df.join(lookup, skill_col, "left")


def category_map(taxonomy: DataFrame) -> Column:
    """The taxonomy as a map literal, for in-row lookups over skill arrays.

    The taxonomy is a configuration table of fixed size, read on the driver
    like the vocabulary.
    """
    rows = check_taxonomy(taxonomy).collect()
    if not rows:
        return F.create_map().cast("map<string,string>")
    pairs = []
    for r in sorted(rows, key=lambda r: r.skill):
        pairs += [F.lit(r.skill), F.lit(r.category)]
    return F.create_map(*pairs)


def categories_of(skills: Column, cmap: Column) -> Column:
    """Distinct categories of a skills array (unknown skills contribute none)."""
    return F.array_distinct(F.array_compact(F.transform(skills, lambda s: F.try_element_at(cmap, s))))


def category_list(skills: Column, cmap: Column) -> Column:
    """Category of each skill that has one, repeats kept (one per skill)."""
    return F.array_compact(F.transform(skills, lambda s: F.try_element_at(cmap, s)))
