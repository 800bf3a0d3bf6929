"""Models over posting tags: role clusters, a salary-band classifier, demand
forecasts and skill embeddings.

Features are the binary term vectors of the four tag families (a term from
two families counts as two features), built by ``CountVectorizer`` and fed to
distributed MLlib estimators. Only model parameters reach the driver: cluster
centres and coefficients, whose size is bounded by the vocabulary.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.config import FAMILIES
from jobsignal.functions import calendar as cal
from jobsignal.operators.rows import explode_elements
from jobsignal.session import checkpointed


def term_tokens(families=FAMILIES) -> Column:
    """'family:term' tokens of a row's tag arrays."""
    def labelled(family):
        return lambda t: F.concat(F.lit(family + ":"), t)
    return F.concat(*[F.transform(F.col(f), labelled(f)) for f in families])


def _features(df: DataFrame):
    tokens = df.withColumn("_tokens", term_tokens())
    model = CountVectorizer(inputCol="_tokens", outputCol="features", binary=True, minDF=1.0).fit(tokens)
    return model.transform(tokens), model.vocabulary


def role_clusters(current: DataFrame, k: int = 8, seed: int = 7, profile_terms: int = 5) -> DataFrame:
    """Each posting's cluster and the cluster's profile: the terms its centre weighs most."""
    featured, vocabulary = _features(current)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(featured)
    profiles = []
    for i, centre in enumerate(model.clusterCenters()):
        top = sorted(range(len(centre)), key=lambda j: (-centre[j], vocabulary[j]))[:profile_terms]
        profiles += [F.lit(i), F.array(*[F.lit(vocabulary[j]) for j in top if centre[j] > 0])]
    profile_map = F.create_map(*profiles)
    return (model.transform(featured)
            .select("posting_id", "crawled_at", F.col("cluster").cast("int"),
                    F.element_at(profile_map, F.col("cluster").cast("int")).alias("profile")))


def held_out(key: Column, folds: int = 5) -> Column:
    """A deterministic fifth of the keys, kept out of training for evaluation."""
    return F.pmod(F.xxhash64(key), F.lit(folds)) == 0


def salary_band_scores(current: DataFrame, threshold: int = 20) -> DataFrame:
    """Train on postings that state a salary (label: a bucket of at least
    ``threshold``); score every posting. held_out rows were not trained on.

    Both classes weigh the same in training, however rare one is, so the
    prediction follows the tags and not the commoner class.
    """
    featured, _ = _features(current)
    labelled = (featured
                .withColumn("label", F.when(F.size("salary_buckets") > 0,
                                            (F.array_max("salary_buckets") >= threshold).cast("double")))
                .withColumn("held_out", held_out(F.col("posting_id"))))
    train = labelled.where(F.col("label").isNotNull() & ~F.col("held_out"))
    high = train.agg(F.avg("label")).first()[0]
    weight = F.when(F.col("label") == 1, F.lit(1 - high)).otherwise(F.lit(high)) if high and high < 1 else F.lit(1.0)
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", maxIter=50,
                               regParam=0.01).fit(train.withColumn("weight", weight))
    return (model.transform(labelled)
            .select("posting_id", "crawled_at", F.col("label").cast("int").alias("label"),
                    vector_to_array("probability")[1].alias("probability"),
                    F.col("prediction").cast("int").alias("prediction"), "held_out"))


def demand_forecast(skills: DataFrame) -> DataFrame:
    """Next month's postings per skill from a least-squares line over its monthly counts.

    Every complete month from the first crawl month on is a point; the month of
    the latest crawl counts only if that crawl was on its last day. Months
    without a mention counting as 0. With those zeros, n, sum(x) and sum(x^2)
    depend only on the span of months, so the fit needs just sum(y) and
    sum(x*y) per skill: one aggregation over the (skill, month) counts, with
    no grid of empty months.
    """
    month = cal.month_start("crawled_at")
    # The span comes from the crawl times alone, so the tagger does not run for it.
    earliest, latest = skills.agg(F.min("crawled_at").cast("date"), F.max("crawled_at").cast("date")).first()
    if earliest is None:
        first = last = None
    else:
        first, last = earliest.replace(day=1), latest.replace(day=1)
        if (latest + timedelta(days=1)).month == latest.month and last > first:
            last = (last - timedelta(days=1)).replace(day=1)
        skills = skills.where(month <= F.lit(last))
    monthly = (explode_elements(skills.select(month.alias("month"), "skills"), "skills", "skill", keep=["month"])
               .groupBy("skill", "month").agg(F.count(F.lit(1)).alias("postings")))
    if first is None:
        return skills.sparkSession.createDataFrame(
            [], "skill string, month date, history_months bigint, last_postings bigint, trend double, "
                "forecast double")
    n = (last.year - first.year) * 12 + last.month - first.month + 1
    sx, sxx = n * (n - 1) / 2.0, (n - 1) * n * (2 * n - 1) / 6.0
    x = F.months_between("month", F.lit(first)).cast("double")
    fit = monthly.groupBy("skill").agg(
        F.sum("postings").cast("double").alias("sy"), F.sum(x * F.col("postings")).alias("sxy"),
        F.max(F.when(x == n - 1, F.col("postings"))).alias("last_postings"))
    denom = n * sxx - sx * sx
    slope = ((F.lit(n) * F.col("sxy") - F.lit(sx) * F.col("sy")) / F.lit(denom)) if denom else F.lit(0.0)
    intercept = (F.col("sy") - slope * F.lit(sx)) / F.lit(n)
    return fit.select(
        "skill", F.add_months(F.lit(last), 1).alias("month"), F.lit(n).cast("bigint").alias("history_months"),
        F.coalesce("last_postings", F.lit(0)).cast("bigint").alias("last_postings"),
        slope.cast("double").alias("trend"),
        F.greatest(F.lit(0.0), intercept + slope * F.lit(float(n))).cast("double").alias("forecast"))


def skill_embeddings(cooccurrence: DataFrame, neighbours: int = 5) -> DataFrame:
    """Each skill's nearest co-occurring skills by the cosine of their co-occurrence vectors.

    A skill's vector holds, for every skill, how much more often the two occur
    together than by chance (positive pointwise mutual information). It comes
    from counts that the vocabulary bounds, whatever the number of postings.
    """
    both = (cooccurrence.select(F.col("skill_a").alias("skill"), F.col("skill_b").alias("other"), "postings")
            .unionByName(cooccurrence.select(F.col("skill_b").alias("skill"), F.col("skill_a").alias("other"), "postings"))
            .transform(checkpointed))
    total = F.lit(both.agg(F.sum("postings")).first()[0])
    each = both.groupBy("skill").agg(F.sum("postings").alias("n"))
    chance = F.col("n") * F.col("other_n") / total
    weighted = (both.join(each, "skill").join(each.select(F.col("skill").alias("other"), F.col("n").alias("other_n")), "other")
                .select("skill", "other", F.greatest(F.lit(0.0), F.log(F.col("postings") / chance)).alias("w")))
    # A skill goes with itself at least as much as with any other, which also keeps every vector above zero.
    itself = weighted.groupBy("skill").agg(F.greatest(F.lit(1.0), F.max("w")).alias("w")).select("skill", F.col("skill").alias("other"), "w")
    vectors = weighted.unionByName(itself).transform(checkpointed)
    size = vectors.groupBy("skill").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("size"))
    other = vectors.select(F.col("skill").alias("neighbour"), "other", F.col("w").alias("v"))
    dots = vectors.join(other, "other").groupBy("skill", "neighbour").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    scored = (dots.join(both.select("skill", F.col("other").alias("neighbour")), ["skill", "neighbour"]).join(size, "skill")
              .join(size.select(F.col("skill").alias("neighbour"), F.col("size").alias("other_size")), "neighbour")
              .select("skill", "neighbour", (F.col("dot") / (F.col("size") * F.col("other_size"))).alias("similarity")))
    order = Window.partitionBy("skill").orderBy(F.desc("similarity"), F.asc("neighbour"))
    return (scored.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= neighbours).select("skill", "rank", "neighbour", "similarity"))
