"""Token counts against the tokenizer library on whole texts."""

import os
import random

import pytest
from tokenizers import Tokenizer

from jobsignal.llm import queries, token_counts


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def direct(tokenizer, text):
    return len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def odd_texts():
    """Made-up texts of characters whose case, class or composition is special, with the names of special tokens in them."""
    rng = random.Random(5)
    parts = [*"aAbİıßΣςσ'’stdm19٣½ⅷ \t\n\r\x0b\x1c\x85\xa0 　é中한ᄀ👍🏽‍.,!<|>_-\x00ﬁǅ𝐀ͅ", "́", "ẹ",
             "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "'ll", "'RE", "internationalisation", "Hello, "]
    return ["".join(rng.choices(parts, k=rng.randrange(16))) for _ in range(3000)]


def test_equals_the_library(spark, tokenizer):
    texts = [None, "", "   ", "x" * 100_000, " " * 2_500_000, "one two  " * 20_000, *odd_texts()]
    docs = spark.createDataFrame([(i if i != 3 else None, t, 1, "z") for i, t in enumerate(texts)] + [(7, "twice", 1, "z")] * 2,
                                 "doc_id long, text string, n_tokens int, `odd.name` string")
    got = token_counts.count_tokens(docs, limit=20).collect()
    assert len(got) == len(texts) + 2 and [r.n_tokens for r in got if r.doc_id == 7][-2:] == [direct(tokenizer, "twice")] * 2
    counts = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in got[:len(texts)]}
    for i, text in enumerate(texts):
        n = direct(tokenizer, text)
        assert counts[i if i != 3 else None] == (len((text or "").encode()), n, n > 20), repr(text)[:200]
    assert token_counts.count_tokens(docs.limit(0)).count() == 0


def test_whole_tokens_are_proven(tokenizer):
    costs = token_counts.WordCosts(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    sample = random.Random(2).sample(sorted(costs.whole), 2000)
    assert all(len(tokenizer.model.tokenize(word)) == 1 for word in sample)


def test_forgetting_words_changes_nothing(tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED", 3)
    costs = token_counts.WordCosts(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text = "a few words, a few more words, and a few again"
    assert costs.count(text) == direct(tokenizer, text) and len(costs) <= 3


def test_vocabulary_that_keeps_white_space_is_refused():
    with pytest.raises(ValueError, match="does not drop white space"):
        token_counts.WordCosts(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_given_documents(spark, sf_small, tokenizer):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()}
    assert {r.doc_id: r.n_tokens for r in queries.document_tokens(spark, sf_small).collect()} == {i: direct(tokenizer, t) for i, t in texts.items()}
