"""Maintained category totals against counting all loaded rows again after each batch."""


import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobsignal.functions import calendar as cal
from jobsignal.operators.tagging import tag_family
from jobsignal.plans import demand, inputs
from jobsignal.plans.maintained_counts import CategoryTotals, maintained_category_counts
from jobsignal.sources import tables


def direct(spark, data_dir):
    """Pairs of current versions per category after each month of arrival."""
    rows = tag_family(tables.postings(spark, data_dir), inputs.vocabulary(spark, data_dir), "skills", keep=("posting_id", "crawled_at", "ingested_at")) \
        .withColumn("batch", cal.month_start("ingested_at")).collect()
    category = dict(map(tuple, tables.skill_categories(spark, data_dir).distinct().collect()))
    before, out = {}, set()
    for batch in sorted({r.batch for r in rows}):
        latest = {}
        for r in rows:
            if r.batch <= batch and (r.posting_id not in latest or r.crawled_at > latest[r.posting_id].crawled_at):
                latest[r.posting_id] = r
        after = {}
        for r in latest.values():
            for skill in r.skills:
                if skill in category:
                    after.setdefault(category[skill], set()).add((r.posting_id, skill))
        for c in before.keys() | after.keys():
            old, new = before.get(c, set()), after.get(c, set())
            if old or new:
                out.add((batch, c, len(new - old), len(old - new), len(new)))
        before = after
    return out


@pytest.fixture(scope="module")
def result(spark, sf_small):
    return {tuple(r) for r in maintained_category_counts(spark, sf_small).collect()}


def test_equals_counting_again(spark, sf_small, result):
    assert result == direct(spark, sf_small)
    last = max(batch for batch, *_ in result)
    current = dict(map(tuple, demand.current_category_counts(spark, sf_small).collect()))
    assert {c: n for batch, c, _, _, n in result if batch == last and n} == current


def test_repeated_and_stopped_batches_change_nothing(spark, sf_small, tmp_path, result, monkeypatch):
    landing = tables.postings(spark, sf_small)
    totals = CategoryTotals(spark, str(tmp_path / "totals"), inputs.vocabulary(spark, sf_small), tables.skill_categories(spark, sf_small))
    months = sorted({batch for batch, *_ in result})[:4]

    def load(batch):
        totals.load(landing.where(cal.month_start("ingested_at") == F.lit(batch)), batch)

    for batch in months[:3]:
        load(batch)
    with monkeypatch.context() as stop:  # the job stops after it has stored the postings
        stop.setattr(totals.totals, "replace", lambda rows: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            load(months[3])
    load(months[3])
    load(months[1])
    load(months[3])
    assert {tuple(r) for r in totals.read().collect()} == {r for r in result if r[0] in months}


def test_replaced_late_and_older_versions(spark, sf_small, tmp_path):
    """Made-up versions of two postings, among them a late one older than what is known."""
    totals = CategoryTotals(spark, str(tmp_path / "totals"), inputs.vocabulary(spark, sf_small), tables.skill_categories(spark, sf_small))
    batches = {1: [(1, 1, "Word, Excel"), (2, 1, "Photoshop")], 2: [(1, 9, "Word, Photoshop"), (1, 9, "Word, Photoshop")], 3: [(1, 5, "Git"), (2, 3, "")]}
    for month, rows in batches.items():
        landed = [(p, dt.datetime(2026, 1, day), text, None) for p, day, text in rows]
        totals.load(spark.createDataFrame(landed, "posting_id long, crawled_at timestamp, description string, requirements string"), dt.date(2026, month, 1))
    assert {(r.batch.month, r.category, r.added, r.removed, r.mentions) for r in totals.read().collect()} == {
        (1, "office", 2, 0, 2), (1, "design_graphics", 1, 0, 1), (2, "office", 0, 1, 1), (2, "design_graphics", 1, 0, 2), (3, "office", 0, 0, 1), (3, "design_graphics", 0, 1, 1)}
