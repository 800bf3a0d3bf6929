import pytest
from pyspark.sql import functions as F

from jobsignal.operators import demand, tagging
from jobsignal.operators.extract import extract_postings
from jobsignal.operators.vocabulary import Vocabulary, validate_vocabulary
from jobsignal.sources.tables import POSTINGS_SCHEMA, VOCAB_SCHEMA
from tests import fixtures as fx


@pytest.fixture(scope="module")
def vocab_df(spark):
    return spark.createDataFrame(fx.vocab_rows(), VOCAB_SCHEMA)


@pytest.fixture(scope="module")
def vocab(vocab_df):
    return Vocabulary.from_dataframe(vocab_df)


@pytest.fixture(scope="module")
def tag_postings(spark):
    rows = fx.postings_rows([(c[1], c[2], None) for c in fx.TAG_CASES])
    return spark.createDataFrame(rows, POSTINGS_SCHEMA)


def test_tag_cases(tag_postings, vocab):
    out = tagging.tag_families(tag_postings, vocab, list(fx.VOCAB), keep=["posting_id"])
    got = {r.posting_id: r for r in out.collect()}
    for i, (case, _, _, fw, lang, dp, sk) in enumerate(fx.TAG_CASES):
        r = got[i]
        assert (r.frameworks, r.languages, r.design_patterns, r.skills) == (fw, lang, dp, sk), case


def test_term_mentions_match_tag_arrays(tag_postings, vocab):
    mentions = tagging.term_mentions(tag_postings, vocab).collect()
    tagged = tagging.tag_families(tag_postings, vocab, list(fx.VOCAB), keep=["posting_id"]).collect()
    expected = sorted((r.posting_id, f, t) for r in tagged for f in fx.VOCAB for t in getattr(r, f))
    assert sorted((m.posting_id, m.family, m.term) for m in mentions) == expected


def test_nfd_text_misses_precomposed_terms(spark, vocab):
    import unicodedata
    text = unicodedata.normalize("NFD", "kiểm thử")
    df = spark.createDataFrame(fx.postings_rows([(text, "", None)]), POSTINGS_SCHEMA)
    assert tagging.tag_family(df, vocab, "skills").first().skills == []


def test_category_counts_over_cases(spark, tag_postings, vocab):
    taxonomy = spark.createDataFrame(fx.TAXONOMY + [("Git", "version_control")], "skill string, category string")
    skills = tagging.tag_family(tag_postings, vocab, "skills")
    counts = demand.skill_counts(demand.explode_skills(skills))
    assert {r.skill: r.postings for r in counts.collect()} == {
        "Git": 2, "Linux": 1, "Jira": 1, " AI ": 1, "Machine Learning": 1, "kiểm thử": 1, "phần cứng": 1,
        "thuật toán": 1, "smart contract": 1, "Photoshop": 1, "Word": 1, "Excel": 1}
    cats = demand.category_counts(demand.categorised_only(demand.label_skills(counts, taxonomy)))
    # ' AI ' is emitted but the key is ' AI', so AI counts 'Machine Learning' only.
    assert {r.category: r.mentions for r in cats.collect()} == fx.CATEGORY_COUNTS


def test_conflicting_taxonomy_is_rejected(spark, tag_postings, vocab):
    from jobsignal.operators.taxonomy import ConflictingTaxonomyError
    taxonomy = spark.createDataFrame([("Git", "a"), ("Git", "b")], "skill string, category string")
    counts = demand.skill_counts(demand.explode_skills(tagging.tag_family(tag_postings, vocab, "skills")))
    with pytest.raises(ConflictingTaxonomyError):
        demand.label_skills(counts, taxonomy)


def test_extract_keeps_rows_and_never_nulls(spark, tag_postings, vocab):
    out = extract_postings(tag_postings.union(tag_postings), vocab)
    assert out.count() == 2 * len(fx.TAG_CASES)
    for col in ("frameworks", "languages", "design_patterns", "skills", "salary_buckets"):
        assert out.where(F.col(col).isNull()).count() == 0


def test_vocabulary_validation(spark):
    rows = [("skills", 0, "Git", False), ("skills", 1, "Git", False), ("frameworks", 0, "Git", False),
            ("languages", 0, " Go ", False), ("languages", 1, "(ab", True), ("languages", 2, "Pro*C", True)]
    df = spark.createDataFrame(rows, VOCAB_SCHEMA)
    got = {(r.family, r.ord): r for r in validate_vocabulary(df).collect()}
    assert got[("skills", 1)].repeated and not got[("skills", 0)].repeated
    assert got[("skills", 0)].other_families == ["frameworks"]
    assert got[("frameworks", 0)].other_families == ["skills"]
    assert got[("languages", 0)].padded
    assert got[("languages", 1)].invalid_regex and not got[("languages", 2)].invalid_regex
    vocab = Vocabulary.from_dataframe(df)
    assert [t.term for t in vocab.family("skills")] == ["Git"]
    assert [t.term for t in vocab.family("languages")] == [" Go ", "Pro*C"]
