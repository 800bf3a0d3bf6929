"""Employers alike by their skills against a comparison of all with all."""

import random

import pytest

from jobsignal.operators import alike
from jobsignal.plans import employers


def direct(sets, top=5):
    out = set()
    for key, skills in sets.items():
        scored = sorted((-len(skills & other) / len(skills | other), name) for name, other in sets.items() if name != key and skills & other)
        out |= {(key, rank, name, -score) for rank, (score, name) in enumerate(scored[:top], 1)}
    return out


def random_sets(rng, n, skills):
    pool = [frozenset(rng.sample(skills, rng.randrange(1, min(len(skills), 30)))) for _ in range(n // 2)]
    sets = {}
    for i in range(n):
        base = set(rng.choice(pool))
        if rng.random() < 0.5:
            base ^= set(rng.sample(skills, rng.randrange(1, 5)))
        sets[f"employer {i * 7919 % n}"] = base
    return sets


@pytest.mark.parametrize("case", ["many skills", "few skills", "lonely"])
def test_equals_comparing_all(spark, case):
    rng = random.Random(case)
    if case == "lonely":  # nobody finds five others, some find none
        sets = {"a": {"x"}, "b": {"x", "y"}, "c": {"z"}, "d": set(), "e": {"w", "y"}}
    else:
        sets = random_sets(rng, 300, [f"skill {i}" for i in range(60 if case == "many skills" else 5)])
    rows = spark.createDataFrame([(k, sorted(s)) for k, s in sets.items()], "company_key string, skills array<string>")
    assert {tuple(r) for r in alike.most_alike(rows).collect()} == direct(sets)


def test_given_employers(spark, sf_medium):
    sets = {r.company_key: set(r.skills) for r in employers.employer_sets(spark, sf_medium).collect()}
    got = employers.company_skill_similarity(spark, sf_medium).collect()
    assert len(sets) > 5 and {tuple(r) for r in got} == direct(sets)


def test_no_employers(spark):
    assert alike.most_alike(spark.createDataFrame([], "company_key string, skills array<string>")).count() == 0


def test_sets_that_nearly_all_overlap(spark, monkeypatch):
    """Blocks hand on a few neighbours a group, however many sets share skills."""
    monkeypatch.setattr(alike, "BLOCK", 40)
    rng = random.Random(7)
    skills = [f"skill {i}" for i in range(150)]
    sets = {f"employer {i}": set(skills) - set(rng.sample(skills, rng.randrange(20))) for i in range(200)}
    rows = spark.createDataFrame([(k, sorted(s)) for k, s in sets.items()], "company_key string, skills array<string>")
    written = []
    monkeypatch.setattr(alike, "_first_of_group", lambda df, top, order, first=alike._first_of_group: written.append(df) or first(df, top, order))
    assert {tuple(r) for r in alike.most_alike(rows).collect()} == direct(sets)
    assert alike.most_alike(rows).count() == 5 * len(sets)
    assert max(len(df.collect()) for df in written) <= len(sets) * 5 * (len(sets) // 40 + 1)
