import unicodedata

import pytest
from pyspark.sql import functions as F

from jobsignal.functions.salary import dong_millions
from jobsignal.operators import demand
from jobsignal.operators import salary as sal
from jobsignal.sources.tables import POSTINGS_SCHEMA
from tests import fixtures as fx


@pytest.fixture(scope="module")
def salary_postings(spark):
    rows = fx.postings_rows([(None, None, c[1]) for c in fx.SALARY_CASES])
    return spark.createDataFrame(rows, POSTINGS_SCHEMA)


def test_salary_cases(salary_postings):
    got = {r.posting_id: r.salary_buckets for r in sal.salary_buckets(salary_postings).collect()}
    for i, (case, text, expected) in enumerate(fx.SALARY_CASES):
        assert got[i] == expected, (case, text)


def test_salary_distribution(salary_postings):
    dist = demand.salary_distribution(sal.salary_buckets(salary_postings))
    assert {r.bucket: r.postings for r in dist.collect()} == fx.SALARY_DISTRIBUTION


def test_nfd_benefits_give_same_buckets(spark):
    text = unicodedata.normalize("NFD", "Lương 15 triệu")
    df = spark.createDataFrame(fx.postings_rows([(None, None, text)]), POSTINGS_SCHEMA)
    assert sal.salary_buckets(df).first().salary_buckets == [15]


def test_hostile_runs_finish(spark):
    texts = ["1" * 20000, "-" * 20000, " " * 20000, ("12 " * 7000) + "triệu", "9" * 20000 + " triệu"]
    df = spark.createDataFrame(fx.postings_rows([(None, None, t) for t in texts]), POSTINGS_SCHEMA)
    out = sal.salary_buckets(df).collect()
    assert len(out) == len(texts)
    for r in out:
        assert all(b % 5 == 0 and 0 <= b <= 100 for b in r.salary_buckets)


def test_intervals_and_amounts(spark):
    rows = fx.postings_rows([(None, None, t) for t in
                             ["Thu nhập 8-17 triệu", "5-10-20 triệu", "$1500", "1000 Usd", "7.5 triệu đồng"]])
    df = spark.createDataFrame(rows, POSTINGS_SCHEMA)
    iv = sal.salary_intervals(sal.salary_mentions(df)).collect()
    by_mention = {(r.posting_id, r.mention): (r.kind, r.low, r.high) for r in iv}
    assert by_mention[(0, " 8-17 triệu")] == ("vnd_range", 8, 17)
    assert by_mention[(1, "5-10-20 triệu")] == ("vnd_range", 5, 0)
    assert by_mention[(2, "$1500")] == ("usd", 34, 34)
    assert by_mention[(3, "1000 Usd")] == ("unparsed", None, None)
    assert by_mention[(4, "7.5 triệu ")] == ("vnd_point", 75, 75)
    usd = sal.salary_usd_amounts(sal.salary_mentions(df)).collect()
    assert [(r.usd, r.vnd_millions) for r in usd] == [(1500, 34)]
    ranges = {r.mention: r.buckets for r in sal.salary_range_buckets(sal.salary_intervals(sal.salary_mentions(df))).collect()}
    assert ranges[" 8-17 triệu"] == [5, 10, 15]
    assert ranges["5-10-20 triệu"] == []


def test_normalise_text_laws(spark):
    texts = ["１５ triệu", unicodedata.normalize("NFD", "Lương tháng"), None, ""]
    df = spark.createDataFrame(fx.postings_rows([(None, None, t) for t in texts]), POSTINGS_SCHEMA)
    got = [r.benefits_nfkc for r in sal.normalise_text(df).orderBy("posting_id").collect()]
    assert got == [unicodedata.normalize("NFKC", t) if t is not None else None for t in texts]


def test_mention_sequence_numbers(spark):
    df = spark.createDataFrame(fx.postings_rows([(None, None, "$100 và $200, 5 triệu")]), POSTINGS_SCHEMA)
    rows = sal.salary_mentions(df).where(F.col("pattern") == 5).orderBy("seq").collect()
    assert [(r.seq, r.mention) for r in rows] == [(0, "$100"), (1, "$200")]


def test_large_dong_amounts_divide_exactly(spark):
    row = spark.range(1).select(dong_millions(F.lit("999.999.999.999.999.999"))).first()
    assert row[0] == 999_999_999_999


def test_no_amount_stops_a_job(spark):
    largest, above = 2 ** 63 - 1, 2 ** 63
    texts = [f"{largest}-5 triệu", f"{largest}-{largest} triệu", f"{above}-5 triệu", f"5-{largest} triệu", f"5-{largest}", f"{largest} triệu",
             f"{largest} đồng", f"${largest}", f"{largest} USD", f"lương từ {largest}", "120 - 150 triệu", "10-12 triệu"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "posting_id bigint, benefits string").withColumn("crawled_at", F.lit(None).cast("timestamp"))
    buckets = {r.posting_id: r.salary_buckets for r in sal.salary_buckets(df).collect()}
    assert buckets[0] == [] and buckets[10] == [] and buckets[11] == [10] and len(buckets) == len(texts)
