"""Pattern mining over postings: association rules and new-term candidates."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.operators.rows import explode_elements

# A token: a maximal run of Unicode letters, decimal digits, '+' and '#'.
# Combining marks are not letters, so decomposed text splits at them.
TOKEN_PATTERN = r"[\p{L}\p{Nd}+#]+"


def association_rules(transactions: DataFrame, min_support: float = 0.01, min_confidence: float = 0.5,
                      max_antecedent: int = 2) -> DataFrame:
    """Rules X -> y over skill sets, with support of X u {y}, confidence and lift.

    Parallel FP-growth mines the frequent itemsets (support of the union at
    least ``min_support``) and derives single-consequent rules; antecedents
    are kept to ``max_antecedent`` skills and sorted.
    """
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence) \
        .fit(transactions.select(F.col("skills").alias("items")))
    rules = model.associationRules
    return (rules.where(F.size("antecedent") <= max_antecedent)
            .select(F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent"),
                    F.col("support").cast("double"), F.col("confidence").cast("double"),
                    F.col("lift").cast("double")))


def row_tokens(*columns) -> F.Column:
    """Distinct lower-cased tokens of two or more characters across the columns."""
    runs = F.concat(*[F.regexp_extract_all(F.coalesce(F.col(c), F.lit("")), F.lit(TOKEN_PATTERN), F.lit(0))
                      for c in columns])
    lowered = F.transform(runs, lambda t: F.lower(t))
    return F.array_distinct(F.filter(lowered, lambda t: F.length(t) >= 2))


def frequent_unknown_tokens(rows: DataFrame, known: list[str], top: int = 50, min_share: float = 0.001,
                            max_share: float = 0.2, columns=("description", "requirements")) -> DataFrame:
    """Tokens not in ``known`` that between min_share and max_share of the postings' versions hold.

    Rows equal in (posting_id, crawled_at) are copies and count once. Each row
    is reduced to its unknown tokens before copies are merged, so no text is
    shuffled; the number of versions comes from the two keys alone.
    """
    keys = ["posting_id", "crawled_at"]
    total = rows.select(*keys).distinct().count()
    unknown = F.array_except(row_tokens(*columns), F.array(*map(F.lit, known)).cast("array<string>"))
    versions = rows.select(*keys, unknown.alias("tokens")).groupBy(*keys).agg(F.first("tokens").alias("tokens"))
    counts = (explode_elements(versions, "tokens", "token")
              .groupBy("token").agg(F.count(F.lit(1)).alias("rows"))
              .where((F.col("rows") >= F.lit(min_share * total)) & (F.col("rows") <= F.lit(max_share * total))))
    return (counts.orderBy(F.desc("rows"), F.asc("token")).limit(top)
            .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("rows"), F.asc("token"))).cast("int"))
            .select("rank", "token", "rows"))
