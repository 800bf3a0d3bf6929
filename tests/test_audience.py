"""Overlaps of skill audiences: exact for few employers, within the bound for many."""

import datetime as dt
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from jobsignal.operators.tagging import tag_family
from jobsignal.plans import inputs
from jobsignal.plans.audience import SkillAudience
from jobsignal.sources import tables


def direct(rows):
    asked = {}
    for company, skills in rows:
        for skill in skills:
            asked.setdefault(skill, set()).add(company)
    return {(a, b): (len(asked[a] - asked[b]), len(asked[b] - asked[a]), len(asked[a] & asked[b])) for a, b in combinations(sorted(asked), 2)}


def answers(overlaps):
    return {(r.skill_a, r.skill_b): (r.only_a, r.only_b, r.both) for r in overlaps.collect()}


def test_any_range_of_days_from_the_stored_sketches(spark, sf_medium, tmp_path):
    postings, vocab = tables.postings(spark, sf_medium), inputs.vocabulary(spark, sf_medium)
    audience = SkillAudience(spark, str(tmp_path / "audience"))
    half = F.col("crawled_at") < F.lit("2026-06-01 00:00:00 UTC").cast("timestamp")
    for part in (postings.where(half), postings.where(~half), postings.where(half)):  # the first days twice
        audience.summarise(part, vocab)
    rows = [(r.company.strip().lower(), r.crawled_at.astimezone(dt.timezone.utc).date(), r.skills)
            for r in tag_family(postings, vocab, "skills", keep=("company", "crawled_at")).collect() if r.company and r.company.strip()]
    for first, last in ((None, None), (dt.date(2026, 5, 20), dt.date(2026, 6, 10)), (None, dt.date(2026, 2, 1))):
        want = direct((c, s) for c, day, s in rows if (not first or day >= first) and (not last or day <= last))
        assert answers(audience.overlaps(first, last)) == want and want


@pytest.mark.parametrize("employers", [60_000])
def test_error_bound(spark, sf_small, tmp_path, employers):
    """Made-up employers: a third ask for Excel alone, a third for Photoshop alone, a third for both."""
    text = F.when(F.col("id") % 3 == 0, "Excel").when(F.col("id") % 3 == 1, "Photoshop").otherwise("Excel, Photoshop")
    postings = spark.range(employers).select(F.concat(F.lit("employer "), "id").alias("company"), text.alias("description"), F.lit("").alias("requirements"),
                                             F.timestamp_seconds(F.col("id") % 5 * 86_400).alias("crawled_at"))
    audience = SkillAudience(spark, str(tmp_path / "audience"))
    audience.summarise(postings, inputs.vocabulary(spark, sf_small))
    got = answers(audience.overlaps())["Excel", "Photoshop"]
    assert all(abs(n - employers / 3) <= 0.05 * employers for n in got)
