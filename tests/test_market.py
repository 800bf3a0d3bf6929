"""Market queries and versioned tables on small rows made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from jobsignal.operators import market, tagging
from jobsignal.operators.extract import extract_postings
from jobsignal.operators.vocabulary import Vocabulary
from jobsignal.plans import vocabulary_change
from jobsignal.plans.archives import TEXTS, PostingHistory
from jobsignal.plans.insight_job import posting_folder_job
from jobsignal.sinks.versions import latest_version, new_version
from jobsignal.sources import tables
from jobsignal.sources.tables import POSTINGS_SCHEMA, VOCAB_SCHEMA
from jobsignal.streaming import jobs
from tests.oracle import rows_multiset


def at(day: int, hour: int = 0, month: int = 3) -> dt.datetime:
    return dt.datetime(2026, month, day, hour, tzinfo=dt.timezone.utc)


def landing(spark, rows):
    """Postings from (id, crawled, ingested, description)."""
    return spark.createDataFrame([(i, "Acme", text, None, None, None, crawled, ingested) for i, crawled, ingested, text in rows], POSTINGS_SCHEMA)


def test_pay_premium_equals_direct_fit(spark):
    rng = np.random.default_rng(3)
    names = ["a", "b", "c", "d"]
    held = rng.random((60, 4)) < 0.4
    held[:, 3] = True  # named by every posting, so worth nothing
    pay = [int(p) for p in rng.integers(0, 20, 60) * 5]
    rows = [([n for n, h in zip(names, row) if h], [p, p + 5]) for row, p in zip(held, pay)] + [(["a"], [])]
    got = {r.skill: r for r in market.skill_pay_premium(spark.createDataFrame(rows, "skills array<string>, salary_buckets array<int>")).collect()}
    x = np.hstack([np.ones((60, 1)), held.astype(float)])
    y = np.array(pay) + 2.5
    want = np.linalg.solve(x.T @ x + np.diag([0, 1, 1, 1, 1]), x.T @ y)
    for i, name in enumerate(names):
        assert got[name].premium == pytest.approx(want[i + 1], abs=1e-9)
        assert got[name].postings == held[:, i].sum()
    assert got["d"].premium == pytest.approx(0, abs=1e-9)


def test_term_hits_inside_longer_words(spark):
    vocab = spark.createDataFrame([("languages", 0, "Java", False), ("frameworks", 0, " Redis", False), ("frameworks", 1, ".NET", True),
                                   ("languages", 1, "C++", False), ("skills", 0, "Git", False)], VOCAB_SCHEMA)
    texts = ["Java/Kotlin, C++", "JavaScript", "JavaScript und Java", "use Redisson", "use Redis.", "internet", "ASP .NET", "Git́ digital"]
    df = landing(spark, [(i, at(1), at(1), text) for i, text in enumerate(texts)] + [(0, at(2), at(2), texts[0])])
    got = {r.term: (r.postings, r.whole_word, r.embedded_share) for r in tagging.term_hit_audit(df, vocab).collect()}
    assert got == {"Java": (3, 2, pytest.approx(1 / 3)), " Redis": (2, 1, 0.5), ".NET": (2, 1, 0.5), "C++": (1, 1, 0.0), "Git": (1, 0, 1.0)}


def test_volume_alert_counts_days_without_a_crawl(spark):
    df = landing(spark, [(i, at(day), at(day), "") for day in (1, 2, 3, 6) for i in range(4)])
    got = [(r.day.day, r.records, r.usual, r.low) for r in market.crawl_volume_alerts(df).orderBy("day").collect()]
    assert got == [(1, 4, None, False), (2, 4, 4.0, False), (3, 4, 4.0, False), (4, 0, 4.0, True), (5, 0, 4.0, True), (6, 4, 4.0, False)]
    assert market.crawl_volume_alerts(df.where("false")).count() == 0


def test_late_version_splits_a_run(spark, tmp_path):
    history = PostingHistory(spark, str(tmp_path / "history"))
    history.merge(landing(spark, [(1, at(1), at(1), "x"), (1, at(9), at(9), "x"), (2, at(1), at(1), None)]))
    late = landing(spark, [(1, at(5), at(20), "y")])
    for _ in range(2):
        history.merge(late)
        runs = [(r.posting_id, r.valid_from.day, r.valid_to and r.valid_to.day, r.description, r.versions, r.changed)
                for r in history.read().orderBy("posting_id", "valid_from").collect()]
        assert runs == [(1, 1, 5, "x", 1, []), (1, 5, 9, "y", 1, ["description"]), (1, 9, None, "x", 1, ["description"]), (2, 1, None, None, 1, [])]
    history.table.compact()
    history.merge(landing(spark, [(3, at(1), at(1), "z")]))
    assert history.read().count() == 5
    assert set(TEXTS) <= set(history.read().columns)


def test_late_arrivals_survive_a_restart(spark, tmp_path):
    source, result, checkpoint = (str(tmp_path / name) for name in ("landing", "result", "checkpoint"))
    batches = [[(1, at(1), at(1, 5), ""), (2, at(1), at(3), ""), (3, at(1), at(3, 1), "")],
               [(4, at(1), at(3, 9), ""), (5, at(8), at(8), "")], [(6, at(8), at(9), ""), (7, at(1), at(9), "")]]
    for batch in batches:
        landing(spark, batch).coalesce(1).write.mode("append").parquet(source)
        jobs.late_arrivals_stream(spark, source, result, checkpoint)
    got = [(r.day.day, r.arrived, r.late) for r in jobs.read_late_arrivals(spark, result).orderBy("day").collect()]
    assert got == [(1, 1, 0), (3, 3, 2), (8, 1, 0), (9, 2, 1)]


def test_folder_job_reads_real_files(spark, tmp_path):
    vocab = spark.createDataFrame([("skills", 0, "Git", False), ("skills", 1, "Word", False)], VOCAB_SCHEMA)
    taxonomy = spark.createDataFrame([("Git", "tools"), ("Git", "tools"), ("Word", "office")], "skill string, category string")
    (tmp_path / "in").mkdir()
    for name, text in {"a.json": '[{"Mô tả công việc": "Git, Word"}, {"Mô tả công việc": "git"}]', "b.json": '{"Yêu cầu ứng viên": "Git"}\n',
                       "broken.json": '[{"Mô tả công việc": "Git"}, {"Mô', "other.txt": '{"Yêu cầu ứng viên": "Git"}'}.items():
        (tmp_path / "in" / name).write_text(text, encoding="utf-8")
    for _ in range(2):
        counts = posting_folder_job(spark, str(tmp_path / "in" / "*.json"), Vocabulary.from_dataframe(vocab), taxonomy, str(tmp_path / "out"))
        assert {r.category: r.mentions for r in counts.collect()} == {"tools": 3, "office": 1}
    assert spark.read.json(str(tmp_path / "out" / "extracted")).count() == 4


def test_changed_vocabulary_equals_extracting_again(spark, sf_small, tmp_path):
    postings, terms = tables.postings(spark, sf_small), tables.vocab_terms(spark, sf_small)
    path = str(tmp_path / "extracted")
    new_terms = vocabulary_change.without_padding(terms)
    extract_postings(postings, Vocabulary.from_dataframe(terms)).write.parquet(new_version(path))
    want = rows_multiset(extract_postings(postings, Vocabulary.from_dataframe(new_terms)).collect())
    report = vocabulary_change.change_vocabulary(spark, path, postings, terms, new_terms).collect()
    assert rows_multiset(spark.read.parquet(latest_version(spark, path)).collect()) == want
    assert report and all(r.new_term == r.old_term.strip(" ") != r.old_term and r.postings_after >= r.postings_before for r in report)
    assert any(r.postings_after > r.postings_before for r in report)
    assert vocabulary_change.change_vocabulary(spark, path, postings, new_terms, new_terms).count() == 0
    assert rows_multiset(spark.read.parquet(latest_version(spark, path)).collect()) == want
