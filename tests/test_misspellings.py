"""Misspelt terms against comparing every word with every term. All texts are made up for the tests."""

import random
import re
import unicodedata
from collections import Counter

from jobsignal.operators import misspellings

TERMS = [("JavaScript", False), (" Python ", False), ("kiểm thử", False), ("Lắpđặt", False), ("Switch", False), ("Pro*Cobol", True), ("router", False), ("routes", False), ("Git", False)]


def edits(word, letters):
    """Everything one edit away from a word."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts if b for c in letters}
            | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}) - {word}


def direct(texts, rare=0.1):
    postings = Counter(w for text in texts for w in set(re.findall(r"[^\W_]+", unicodedata.normalize("NFC", text.lower()))))
    terms = {unicodedata.normalize("NFC", t.strip().lower()) for t, regex in TERMS if not regex}
    terms = {t for t in terms if len(t) >= 6 and t.isalpha()}
    letters = {c for w in postings for c in w}
    return {(w, t, n, postings[t]) for t in terms for w in edits(t, letters | set(t)) if (n := postings.get(w)) and w not in terms and t not in w and n <= rare * postings[t]}


def test_all_terms_within_one_edit_are_found(spark):
    rng = random.Random(12)
    words = ["javascript", "Python", "router", "Lắpđặt", "switch", "routes", "git", "excellent", "pythons", "javascripts", unicodedata.normalize("NFD", "lắpđặt")]
    texts = [" ".join(rng.choices(words, k=6)) for _ in range(400)]
    for i in range(0, 400, 9):
        word = rng.choice(["javascript", "python", "router", "switch", "lắpđặt"])
        texts[i] += ", " + rng.choice(sorted(edits(word, "aeđ1"))) + "."
    texts += ["javascirpt " * 3, "jvaascirpt", "rotuer rotuer"]
    current = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "posting_id long, description string, requirements string")
    vocab = spark.createDataFrame([("skills", i, t, r) for i, (t, r) in enumerate(TERMS)], "family string, ord int, term string, is_regex boolean")
    got = {tuple(r) for r in misspellings.misspelt_terms(current, vocab).collect()}
    assert got == direct(texts)
    found = {(w, t) for w, t, *_ in got}
    assert ("javascirpt", "javascript") in found and not {w for w, _ in found} & {"javascripts", "pythons", "jvaascirpt", "routes", "git"}
    assert misspellings.misspelt_terms(current.limit(0), vocab).count() == 0
