import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from jobsignal.operators.extract import EXTRACTED_SCHEMA
from jobsignal.plans import demand, export
from jobsignal.sinks import documents as docs
from jobsignal.sinks.json_files import read_json_lines, write_json_lines
from jobsignal.sources.crawl_json import read_posting_files, scan_json_content

# Made-up crawl files covering the reader's odd cases.
FILES = [
    ("a.json", '[{"name": "A", "Mô tả công việc": "Python", "extra": 1}, {"name": "B", "Quyền lợi": 5}]'),
    ("b.json", '{"name": "Solo", "Yêu cầu ứng viên": ["p", "q"]}'),
    ("c.json", '{"name": "L1"}\n{"name": "L2"}\n'),
    ("d.json", '[{"name": "T1"}, {"name": "T2"'),
    ("e.json", "[]"),
    ("f.json", '[{"name": "\\u0043\\u00f4ng ty", "Cách thức ứng tuyển": null}]'),
]


def _scan(spark):
    files = spark.createDataFrame(FILES, "file_path string, content string")
    return {(r.file_path, r.company): r for r in scan_json_content(files).collect()}


def test_scan_cases(spark):
    rows = _scan(spark)
    assert rows[("a.json", "A")].description == "Python"
    assert rows[("a.json", "B")].benefits == "5"
    assert json.loads(rows[("b.json", "Solo")].requirements) == ["p", "q"]
    assert ("c.json", "L1") in rows and ("c.json", "L2") not in rows
    truncated = rows[("d.json", None)]
    assert (truncated.description, truncated.benefits, truncated.how_to_apply) == (None, None, None)
    assert not any(k[0] == "e.json" for k in rows)
    assert ("f.json", "Công ty") in rows


def test_numbers_keep_their_text(spark):
    """Made-up values: numbers as fields, in nested values and inside strings."""
    numbers = ["1.50", "1e3", "12000000.25", "-0", "-0.10", "1234567890123456789012", "7"]
    escapes = "\\u1ea1" * 50_000
    text = "[" + ",".join(f'{{"name": {n}, "Quyền lợi": "from: 2.50, \\"3.0\\": {escapes}", "Mô tả công việc": [{n}, "4.0"]}}'
                          for n in numbers) + "]"
    files = spark.createDataFrame([("n.json", text), ("bad.json", '[{"name": 1.50, "x": 01.5}]')],
                                  "file_path string, content string")
    rows = scan_json_content(files).where("file_path = 'n.json'").collect()
    assert [r.company for r in rows] == numbers
    assert {r.benefits for r in rows} == {'from: 2.50, "3.0": ' + "\u1ea1" * 50_000}
    assert [json.loads(r.description) for r in rows] == [[json.loads(n), "4.0"] for n in numbers]
    assert [r.company for r in scan_json_content(files).where("file_path = 'bad.json'").collect()] == [None]
    plan = scan_json_content(files)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_scan_agrees_with_file_reader(spark, tmp_path):
    for name, content in FILES:
        (tmp_path / name).write_text(content, encoding="utf-8")
    from_files = read_posting_files(spark, str(tmp_path / "*.json"))
    got = sorted((r.file_path.rsplit("/", 1)[-1], r.company, r.description, r.benefits)
                 for r in from_files.collect())
    files = spark.createDataFrame(FILES, "file_path string, content string")
    want = sorted((r.file_path, r.company, r.description, r.benefits) for r in scan_json_content(files).collect())
    assert got == want


def test_json_lines_round_trip(spark, tmp_path):
    ts = dt.datetime(2026, 5, 1, 10, 20, 30, 123456)
    rows = [(1, ts, "Công ty Ví Dụ", [" Redis", "Git"], [], [" WPF"], ["kiểm thử"], [5, 10]),
            (2, ts, None, [], [" C "], [], [], []),
            (2, ts, None, [], [" C "], [], [], [])]
    df = spark.createDataFrame(rows, EXTRACTED_SCHEMA)
    path = str(tmp_path / "out")
    write_json_lines(df, path)
    write_json_lines(df, path)
    assert spark.read.json(path).count() == 3
    back = read_json_lines(spark, path, EXTRACTED_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())


def test_folders_of_others_are_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "theirs")
    spark.range(3).write.json(path)
    with pytest.raises(Exception, match="already exists"):
        write_json_lines(spark.range(1), path)
    assert spark.read.json(path).count() == 3


def test_results_can_supersede_those_of_others(spark, tmp_path):
    """Earlier content of the folder stays, but readers see the newest result alone."""
    path = str(tmp_path / "nightly")
    write_json_lines(spark.range(3), path)
    spark.range(7).write.mode("append").json(path)  # by somebody else
    for n in (5, 2):
        write_json_lines(spark.range(n), path, supersede=True)
        assert read_json_lines(spark, path, "id long").count() == n
    lines = docs.bulk_lines(docs.json_documents(spark.range(4)), "numbers")
    docs.write_bulk_files(lines, path, supersede=True)
    assert sorted(json.loads(r.document)["id"] for r in docs.read_bulk_documents(spark, path).collect()) == [0, 1, 2, 3]


def test_exported_documents_are_the_postings_and_categories(spark, sf_small):
    exported = {}
    for row in export.index_export(spark, sf_small).collect():
        exported.setdefault(row.index_name, []).append(json.loads(row.document))
    def key(document):
        return json.dumps(document, sort_keys=True)
    postings = [json.loads(r.document) for r in export.json_documents(spark, sf_small).collect()]
    assert sorted(exported["recruit"], key=key) == sorted(postings, key=key) and postings
    assert {d["category"]: d["mentions"] for d in exported["grouped_knowledges"]} == dict(map(tuple, demand.category_counts(spark, sf_small).collect()))
    upserted = {r.doc_id: json.loads(r.document) for r in export.recruit_index_upsert(spark, sf_small).collect()}
    assert set(upserted) == {d["posting_id"] for d in postings} and all(d in postings for d in upserted.values())


def test_documents_keep_nulls_and_utc(spark):
    ts = dt.datetime(2026, 5, 1, 10, 20, 30, 123456, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(7, ts, None, [])], "posting_id bigint, crawled_at timestamp, company string, "
                                                    "frameworks array<string>")
    doc = json.loads(docs.json_documents(df).first().document)
    assert doc == {"posting_id": 7, "crawled_at": "2026-05-01T10:20:30.123456Z", "company": None, "frameworks": []}


def test_bulk_files_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, "x"), (2, None)], "posting_id bigint, company string")
    lines = docs.bulk_lines(docs.json_documents(df, keep=["posting_id"]), "recruit", id_col="posting_id")
    path = str(tmp_path / "bulk")
    docs.write_bulk_files(lines, path)
    docs.write_bulk_files(lines, path)
    raw = [r.value for r in spark.read.text(path).collect()]
    assert len(raw) == 4
    actions = [json.loads(v) for v in raw if '"index"' in v]
    assert sorted(a["index"]["_id"] for a in actions) == ["1", "2"]
    back = [json.loads(r.document) for r in docs.read_bulk_documents(spark, path).collect()]
    assert sorted(back, key=lambda d: d["posting_id"]) == [{"posting_id": 1, "company": "x"},
                                                         {"posting_id": 2, "company": None}]


def test_scan_modes(spark):
    files = spark.createDataFrame(FILES, "file_path string, content string")
    dropped = scan_json_content(files, mode="DROPMALFORMED")
    assert dropped.where(F.col("file_path") == "d.json").count() == 0
    lines = scan_json_content(files.where(F.col("file_path") == "c.json"), multi_line=False)
    assert sorted(r.company for r in lines.collect()) == ["L1", "L2"]
