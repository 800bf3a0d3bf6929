import datetime as dt
import json
import time

import pytest
from pyspark.sql import functions as F

from jobsignal.operators.demand import category_counts_from
from jobsignal.operators.vocabulary import Vocabulary
from jobsignal.plans.current_table import CurrentPostingsTable
from jobsignal.plans.incremental import IncrementalIngest
from jobsignal.plans.insight_job import read_outputs, run_posting_insight_job
from jobsignal.sources.tables import POSTINGS_SCHEMA, VOCAB_SCHEMA
from jobsignal.streaming import jobs as streams
from tests import fixtures as fx

TAXONOMY_SCHEMA = "skill string, category string"


@pytest.fixture(scope="module")
def vocab(spark):
    return Vocabulary.from_dataframe(spark.createDataFrame(fx.vocab_rows(), VOCAB_SCHEMA))


@pytest.fixture(scope="module")
def taxonomy(spark):
    return spark.createDataFrame(fx.TAXONOMY, TAXONOMY_SCHEMA)


def _file(records):
    keys = ("name", "Mô tả công việc", "Yêu cầu ứng viên", "Quyền lợi")
    return json.dumps([dict(zip(keys, r)) for r in records], ensure_ascii=False)


# Made-up crawl files: tagging cases as records, one copy under a new path,
# one truncated file.
CRAWL_FILES = [
    ("raw/1.json", dt.datetime(2026, 1, 5), _file([("A", c[1], c[2], "Lương 15 triệu") for c in fx.TAG_CASES[:4]])),
    ("raw/2.json", dt.datetime(2026, 4, 5), _file([("B", c[1], c[2], "$1500") for c in fx.TAG_CASES[4:]])),
    ("raw/2-copy.json", dt.datetime(2026, 4, 6), _file([("B", c[1], c[2], "$1500") for c in fx.TAG_CASES[4:]])),
    ("raw/3.json", dt.datetime(2026, 8, 5), '[{"name": "C"'),
]


def _multiset(df, cols):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.select(*cols).collect())


def test_insight_job_outputs_agree_and_rerun_replaces(spark, tmp_path, vocab, taxonomy):
    files = spark.createDataFrame(CRAWL_FILES, "file_path string, crawled_at timestamp, content string")
    out = str(tmp_path / "job")
    first = _multiset(run_posting_insight_job(spark, files, vocab, taxonomy, out), ["file_path", "company", "skills"])
    rows = run_posting_insight_job(spark, files, vocab, taxonomy, out)
    assert _multiset(rows, ["file_path", "company", "skills"]) == first
    assert rows.count() == 4 + 7 + 7 + 1
    outputs = read_outputs(spark, out)
    assert outputs["recruit"].count() == rows.count()
    assert all("skills" not in json.loads(r.document) for r in outputs["recruit"].collect())
    counts = {r.category: r.mentions for r in outputs["grouped_knowledges"].collect()}
    assert counts == {r.category: r.mentions for r in category_counts_from(rows, taxonomy).collect()}
    assert counts["version_control"] == 2  # 'Git' in t0 and inside 'digital' in t2
    assert rows.where(F.col("company").isNull()).count() == 1


def test_incremental_ingest_resumes_without_repeats(spark, tmp_path, vocab, taxonomy):
    files = spark.createDataFrame(CRAWL_FILES, "file_path string, crawled_at timestamp, content string")
    ingest = IncrementalIngest(spark, str(tmp_path / "inc"), vocab, taxonomy)
    early = files.where(F.col("crawled_at") < F.lit(dt.datetime(2026, 3, 1)))
    assert ingest.run(early, stop_before_commit=True) is not None
    assert ingest.table().count() == 0
    assert ingest.run(early) is not None
    assert ingest.run(early) is None
    ingest.run(files)
    assert ingest.run(files) is None
    whole = run_posting_insight_job(spark, files, vocab, taxonomy, str(tmp_path / "whole"))
    cols = ["file_path", "company", "frameworks", "skills", "salary_buckets"]
    assert _multiset(ingest.table(), cols) == _multiset(whole, cols)
    total = sum(r.mentions for r in ingest.category_counts().collect())
    assert total == ingest.table().select(F.explode("skills")).join(taxonomy.withColumnRenamed("skill", "col"),
                                                                    "col").count()


def _postings(spark, rows):
    return spark.createDataFrame(rows, POSTINGS_SCHEMA)


def _row(pid, day, benefits, ingested_day=None):
    t = dt.datetime(2026, 6, day, 9, 0)
    i = dt.datetime(2026, 6, ingested_day or day, 12, 0)
    return (pid, "Co", "Python and Docker", "Git", benefits, None, t, i)


def test_current_table_merge(spark, tmp_path, vocab):
    table = CurrentPostingsTable(spark, str(tmp_path / "current"), vocab)
    table.merge(_postings(spark, [_row(1, 10, "Lương 15 triệu"), _row(2, 10, "$1500"), _row(2, 10, "$1500")]))
    table.merge(_postings(spark, [_row(1, 20, "Lương 30 triệu")]))
    # A late, older version arrives after the newer one.
    table.merge(_postings(spark, [_row(1, 5, "Lương 50 triệu", ingested_day=25)]))
    before = sorted(table.read().collect())
    table.merge(_postings(spark, [_row(1, 20, "Lương 30 triệu")]))
    after = sorted(table.read().collect())
    assert before == after
    got = {r.posting_id: r for r in after}
    assert got[1].salary_buckets == [30] and got[1].versions == 3
    assert got[2].salary_buckets == [30] and got[2].versions == 1
    assert got[1].frameworks == ["Docker", "Git"] and got[1].languages == ["Python"]


def _landing(spark, folder, rows):
    _postings(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def test_streams_resume_exactly_once(spark, tmp_path, vocab, taxonomy):
    landing = str(tmp_path / "landing")
    first = [_row(1, 10, "Lương 15 triệu"), _row(2, 11, "$1500"), _row(2, 11, "$1500")]
    second = [_row(3, 12, "8 triệu"), _row(1, 20, "Lương 30 triệu"), _row(4, 2, "", ingested_day=28)]
    _landing(spark, landing, first)
    sink, ck = str(tmp_path / "sink"), str(tmp_path / "ck")
    dsink, dck = str(tmp_path / "dsink"), str(tmp_path / "dck")
    cres, cck = str(tmp_path / "cres"), str(tmp_path / "cck")
    streams.extract_stream(spark, landing, vocab, sink, ck)
    streams.distinct_stream(spark, landing, dsink, dck)
    streams.category_counts_stream(spark, landing, vocab, taxonomy, cres, cck)
    _landing(spark, landing, second)
    for _ in range(2):
        streams.extract_stream(spark, landing, vocab, sink, ck)
        streams.distinct_stream(spark, landing, dsink, dck)
        streams.category_counts_stream(spark, landing, vocab, taxonomy, cres, cck)
    assert spark.read.parquet(sink).count() == 6
    assert sorted((r.posting_id, r.crawled_at.day) for r in spark.read.parquet(dsink).collect()) == \
        [(1, 10), (1, 20), (2, 11), (3, 12), (4, 2)]
    assert {r.category: r.mentions for r in streams.read_result(spark, cres).collect()} == {"version_control": 6}


def test_daily_stream_counts_late_rows(spark, tmp_path, vocab):
    landing = str(tmp_path / "landing")
    _landing(spark, landing, [_row(1, 10, ""), _row(2, 11, "")])
    _landing(spark, landing, [_row(3, 1, "", ingested_day=29)])
    res, ck = str(tmp_path / "res"), str(tmp_path / "ck")
    streams.daily_skill_counts_stream(spark, landing, vocab, res, ck)
    got = {(r.day.day, r.skill): r.postings for r in streams.read_result(spark, res).collect()}
    assert got == {(10, "Git"): 1, (11, "Git"): 1, (1, "Git"): 1}


def test_watermarked_stream_drops_rows_later_than_the_delay(spark, tmp_path, vocab):
    """One file per micro-batch: a row from before the watermark arrives after it has passed."""
    landing, sink = str(tmp_path / "landing"), str(tmp_path / "sink")
    for rows in ([_row(1, 10, "")], [_row(2, 20, "")], [_row(3, 21, "")],
                 [_row(4, 10, "", ingested_day=22)], [_row(5, 28, "")]):
        _landing(spark, landing, rows)
        time.sleep(1.1)
    streams.watermarked_skill_counts_stream(spark, landing, vocab, sink, str(tmp_path / "ck"), batch_bytes=1)
    got = {(r.day.day, r.skill): r.postings for r in spark.read.parquet(sink).collect()}
    assert got == {(10, "Git"): 1, (20, "Git"): 1, (21, "Git"): 1}
