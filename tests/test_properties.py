"""Laws of the tagger and the salary parser over generated texts."""

import unicodedata

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from jobsignal.operators import salary as sal
from jobsignal.operators import tagging
from jobsignal.operators.vocabulary import Vocabulary
from jobsignal.sources.tables import POSTINGS_SCHEMA, VOCAB_SCHEMA
from tests import fixtures as fx

# Pieces of made-up benefits and job texts, mixed at random.
PIECES = ["Lương", "lương từ", " ", "-", ".", ",", "$", "USD", "usd", "triệu", "TRIỆU", "m", "M", "đồng",
          "１５", "000", "5", "12", "7.5", "1,500", "\n", "tháng 13", "Python", "javascript", "Go", " C ",
          "kiểm thử", "KIỂM THỬ", "Git", "digital", "ASP.NET", "process", "A+", "Word"]
TEXTS = st.lists(st.sampled_from(PIECES), max_size=25).map("".join)


@pytest.fixture(scope="module")
def vocab(spark):
    return Vocabulary.from_dataframe(spark.createDataFrame(fx.vocab_rows(), VOCAB_SCHEMA))


def _postings(spark, texts):
    return spark.createDataFrame(fx.postings_rows([(t, t[::-1], t) for t in texts]), POSTINGS_SCHEMA)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_bucket_laws(spark, texts):
    df = _postings(spark, texts)
    nfd = spark.createDataFrame(fx.postings_rows([(None, None, unicodedata.normalize("NFD", t)) for t in texts]),
                                POSTINGS_SCHEMA)
    got = {r.posting_id: r.salary_buckets for r in sal.salary_buckets(df).collect()}
    got_nfd = {r.posting_id: r.salary_buckets for r in sal.salary_buckets(nfd).collect()}
    assert got == got_nfd
    for buckets in got.values():
        assert buckets == sorted(set(buckets))
        assert all(b % 5 == 0 and 0 <= b <= 100 for b in buckets)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(TEXTS, min_size=1, max_size=40))
def test_tags_follow_vocabulary_order(spark, vocab, texts):
    df = _postings(spark, texts)
    out = tagging.tag_families(df, vocab, list(fx.VOCAB), keep=["posting_id"]).collect()
    assert len(out) == len(texts)
    for r in out:
        for family, terms in fx.VOCAB.items():
            got = getattr(r, family)
            assert got == [t for t in terms if t in got]
            text = (texts[r.posting_id] + " " + texts[r.posting_id][::-1]).lower()
            for t in terms:
                if t not in fx.REGEX_TERMS:
                    assert (t in got) == (t.lower() in text)
