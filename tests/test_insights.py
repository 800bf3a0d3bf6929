"""Graph, mining, estimate and model queries against brute-force versions
computed in Python from the same tagged rows."""

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsignal.operators import models
from jobsignal.operators.approximate import hash_sample
from jobsignal.operators import mining, tagging
from jobsignal.plans import estimates, inputs, insights
from jobsignal.plans import history as history_plans
from jobsignal.sources import tables


@pytest.fixture(scope="module")
def skill_rows(spark, sf_medium):
    vocab = inputs.vocabulary(spark, sf_medium)
    tagged = tagging.tag_family(tables.postings(spark, sf_medium), vocab, "skills")
    return [(r.posting_id, r.crawled_at, list(r.skills)) for r in tagged.collect()]


def _cooccurrence(skill_rows):
    pairs = Counter()
    for _, _, skills in skill_rows:
        for a, b in itertools.combinations(sorted(set(skills)), 2):
            pairs[(a, b)] += 1
    return pairs


def test_pagerank_matches_power_iteration(spark, sf_medium, skill_rows):
    pairs = _cooccurrence(skill_rows)
    nodes = sorted({s for p in pairs for s in p})
    idx = {s: i for i, s in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), c in pairs.items():
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = c
    transition = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * transition.T @ r
    got = {row.skill: row.rank for row in insights.skill_graph_pagerank(spark, sf_medium).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1) < 1e-9
    for s in nodes:
        assert abs(got[s] - r[idx[s]]) < 1e-8


def test_communities_match_union_find(spark, sf_medium, skill_rows):
    threshold = 10
    pairs = _cooccurrence(skill_rows)
    parent = {s: s for _, _, skills in skill_rows for s in skills}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (a, b), c in pairs.items():
        if c >= threshold:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for s in parent:
        groups[find(s)].append(s)
    want = {s: (min(g), len(g)) for g in groups.values() for s in g}
    got = insights.skill_communities(spark, sf_medium, min_pairs=threshold).collect()
    assert {r.skill: (r.component, r.size) for r in got} == want
    assert any(size > 1 for _, size in want.values())


def test_association_rules_match_counts(spark, sf_medium, skill_rows):
    latest = {}
    for pid, ts, skills in skill_rows:
        if pid not in latest or ts > latest[pid][0]:
            latest[pid] = (ts, frozenset(skills))
    transactions = [s for _, s in latest.values()]
    n = len(transactions)

    def support(items):
        return sum(1 for t in transactions if items <= t) / n

    rules = insights.skill_association_rules(spark, sf_medium).collect()
    assert rules
    for r in rules:
        x, y = frozenset(r.antecedent), r.consequent
        assert len(x) in (1, 2) and y not in x and list(r.antecedent) == sorted(r.antecedent)
        assert abs(r.support - support(x | {y})) < 1e-12 and r.support >= 0.01
        assert abs(r.confidence - support(x | {y}) / support(x)) < 1e-9 and r.confidence >= 0.5
        assert abs(r.lift - r.confidence / support(frozenset([y]))) < 1e-9
    singles = sorted({s for t in transactions for s in t})
    expected = 0
    for a, b in itertools.combinations(singles, 2):
        both = support(frozenset([a, b]))
        if both >= 0.01:
            expected += (both / support(frozenset([a])) >= 0.5) + (both / support(frozenset([b])) >= 0.5)
    assert sum(1 for r in rules if len(r.antecedent) == 1) == expected


def test_approximate_counts_within_bounds(spark, sf_medium, skill_rows):
    companies = defaultdict(set)
    vocab = inputs.vocabulary(spark, sf_medium)
    tagged = tagging.tag_family(tables.postings(spark, sf_medium), vocab, "skills", keep=["company"]).collect()
    for r in tagged:
        key = (r.company or "").strip().lower()
        if key:
            for s in r.skills:
                companies[s].add(key)
    got = {r.skill: r.companies for r in history_plans.approx_distinct_companies_per_skill(spark, sf_medium).collect()}
    assert set(got) == set(companies)
    for s, keys in companies.items():
        assert abs(got[s] - len(keys)) <= max(0.05 * len(keys), 2)
    top = estimates.approx_top_skills(spark, sf_medium).collect()
    counts = Counter(s for _, _, skills in skill_rows for s in skills)
    assert [(r.skill, r.estimate) for r in top] == [
        (s, float(c)) for s, c in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]]


def _ranking_quality(rows) -> float:
    """Share of (label 1, label 0) pairs that the probability orders rightly (AUC)."""
    high, low = ([r.probability for r in rows if r.label == label] for label in (1, 0))
    return sum((h > l) + (h == l) / 2 for h in high for l in low) / (len(high) * len(low))


def test_salary_band_classifier_separates_rare_classes(spark):
    """Made-up postings: one in ten pays little, and only those ask for Excel."""
    rows = [(i, dt.datetime(2026, 1, 1), ["Docker"], ["Java"], [], ["Excel" if i % 10 == 0 else "Git"],
             [] if i % 7 == 0 else [5 if i % 10 == 0 else 30]) for i in range(600)]
    scores = models.salary_band_scores(spark.createDataFrame(
        rows, "posting_id long, crawled_at timestamp, frameworks array<string>, languages array<string>, "
              "design_patterns array<string>, skills array<string>, salary_buckets array<int>"))
    held = scores.where(F.col("held_out") & F.col("label").isNotNull()).collect()
    assert _ranking_quality(held) > 0.99 and all(r.prediction == r.label for r in held)


def test_new_terms_count_each_version_once(spark):
    """Made-up postings: Kafka in three of ten, one of them loaded twice; Rust is known."""
    t = dt.datetime(2026, 1, 1)
    rows = [(i, t, "Kafka Rust" if i < 3 else f"only{i}", None) for i in range(10)]
    got = mining.frequent_unknown_tokens(
        spark.createDataFrame([*rows, rows[0]], "posting_id long, crawled_at timestamp, description string, requirements string"),
        ["rust"], top=1, max_share=0.3).collect()
    assert [tuple(r) for r in got] == [(1, "kafka", 3)]


def test_forecast_ignores_a_month_cut_short(spark):
    """Made-up series: ten postings a month, then one on the first day of the next."""
    rows = [(dt.datetime(2026, m, d), ["Go"]) for m in (1, 2, 3) for d in range(1, 11)] + [(dt.datetime(2026, 4, 1), ["Go"])]
    got = models.demand_forecast(spark.createDataFrame(rows, "crawled_at timestamp, skills array<string>")).first()
    assert (got.month, got.history_months, got.last_postings) == (dt.date(2026, 4, 1), 3, 10)
    assert math.isclose(got.forecast, 10) and math.isclose(got.trend, 0, abs_tol=1e-9)


def test_skills_used_alike_are_neighbours(spark):
    """Made-up counts: a and b share their company, c and d theirs."""
    pairs = [("a", "b", 50), ("a", "x", 40), ("b", "x", 40), ("c", "d", 50), ("c", "y", 40), ("d", "y", 40), ("a", "c", 1)]
    got = {r.skill: r for r in models.skill_embeddings(spark.createDataFrame(pairs, "skill_a string, skill_b string, postings long")).where("rank = 1").collect()}
    assert got["a"].neighbour in "bx" and got["c"].neighbour in "dy" and 0.5 < got["a"].similarity <= 1.0


def test_sample_does_not_depend_on_partitions(spark):
    rows = spark.range(20_000)
    few, many = (sorted(r.id for r in hash_sample(rows.repartition(n)).collect()) for n in (2, 9))
    assert few == many and 1_800 < len(few) < 2_200


def test_category_suggestions_match_brute_force(spark, sf_medium, skill_rows):
    pairs = _cooccurrence(skill_rows)
    taxonomy = {r.skill: r.category for r in tables.skill_categories(spark, sf_medium).collect()}
    skills = {s for _, _, sk in skill_rows for s in sk}
    scores = defaultdict(Counter)
    for (a, b), c in pairs.items():
        for x, y in ((a, b), (b, a)):
            if x not in taxonomy and y in taxonomy:
                scores[x][taxonomy[y]] += c
    want = {}
    for s in skills - set(taxonomy):
        if scores[s]:
            cat, score = sorted(scores[s].items(), key=lambda kv: (-kv[1], kv[0]))[0]
            want[s] = (cat, score)
    got = {r.skill: (r.category, r.score) for r in insights.uncategorised_skill_suggestions(spark, sf_medium).collect()}
    assert got == want and want
