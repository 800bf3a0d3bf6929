"""Open postings on small made-up crawls, against counting at every instant."""

import datetime as dt
import random

from jobsignal.operators import openings

UTC = dt.timezone.utc
DAY = dt.timedelta(days=1)


def direct(rows, taxonomy, life=30 * DAY):
    crawls, latest = {}, {}
    for posting, at, skills in rows:
        crawls.setdefault(posting, set()).add(at)
        latest[posting] = max(latest.get(posting, (at, skills)), (at, skills))
    categories = {p: {taxonomy[s] for s in skills if s in taxonomy} for p, (_, skills) in latest.items()}
    instants = {at + gap for times in crawls.values() for at in times for gap in (0 * DAY, life)}
    months, at = set(), min(instants).replace(day=1, hour=0, minute=0, second=0, microsecond=0)
    while at <= max(instants):
        months.add(at)
        at = (at + 32 * DAY).replace(day=1)
    best = {}
    for at in sorted(instants | months):
        for category in set(taxonomy.values()):
            n = sum(category in categories[p] and any(c <= at < c + life for c in times) for p, times in crawls.items())
            key = (at.date().replace(day=1), category)
            if n and n > best.get(key, (0,))[0]:
                best[key] = (n, at)
    return {(*key, *value) for key, value in best.items()}


def test_equals_counting_at_every_instant(spark):
    rng = random.Random(6)
    taxonomy = {"java": "code", "python": "code", "excel": "office", "none": "never"}
    start = dt.datetime(2026, 1, 1, tzinfo=UTC)
    rows = []
    for posting in range(60):
        at = start + rng.randrange(300) * DAY + dt.timedelta(microseconds=rng.choice([0, 0, 1, 7]))
        for _ in range(rng.randrange(1, 5)):
            rows += [(posting, at, rng.sample(["java", "python", "excel", "other"], rng.randrange(4)))] * rng.choice([1, 1, 2])
            at += rng.choice([10 * DAY, 30 * DAY, 30 * DAY + dt.timedelta(microseconds=1), 75 * DAY])
    frame = spark.createDataFrame(rows, "posting_id long, crawled_at timestamp, skills array<string>")
    lookup = spark.createDataFrame(list(taxonomy.items()), "skill string, category string")
    got = {(r.month, r.category, r.peak, r.peak_at.astimezone(UTC)) for r in openings.open_postings_over_time(frame, lookup).collect()}
    assert got == direct(rows, taxonomy)
    assert openings.open_postings_over_time(frame.limit(0), lookup).count() == 0
