"""Employer identities and components against direct comparison. All names are made up for the tests."""

import random
import re
import unicodedata

from jobsignal.operators import identities
from jobsignal.operators.components import smallest_reachable

LEGAL = set(identities.LEGAL_FORMS)


def words_of(name):
    plain = "".join(c for c in unicodedata.normalize("NFD", name.replace("đ", "d")) if unicodedata.category(c) != "Mn")
    return tuple(w for w in re.findall(r"[^\W_]+", plain) if w not in LEGAL)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def same_employer(a, b):
    if not a or not b or len(a) != len(b):
        return False
    differ = [(x, y) for x, y in zip(a, b) if x != y]
    return not differ or len(differ) == 1 and all(len(w) >= 7 and w.isalpha() for w in differ[0]) and differ[0][0][0] == differ[0][1][0] and one_edit(*differ[0])


def direct(names):
    names = sorted(set(names))
    root = {n: n for n in names}
    words = {n: words_of(n) for n in names}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if same_employer(words[a], words[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {n: low if r == high else r for n, r in root.items()}
    return {(n, r, sum(x == r for x in root.values())) for n, r in root.items()}


def identified(spark, names):
    return {tuple(r) for r in identities.employer_identities(spark.createDataFrame([(n,) for n in names], "name string")).collect()}


def test_spellings_of_one_employer_merge_and_similar_names_stay_apart(spark):
    names = ["abc software co., ltd", "cty abc software", "công ty tnhh abc sofware", "cty abc softwarre", "abc hardware", "abd software",
             "abc software 2", "đại phát", "dai phat jsc", "đại phúc", "công ty cổ phần", "co phan", "...", "việt nam technology", "viet nam technologyy",
             "việt nam bechnology", "viet nam tech2ology", "technology việt nam", None]
    got = identified(spark, names)
    assert got == direct(n for n in names if n)
    employer = {name: to for name, to, _ in got}
    assert employer["công ty tnhh abc sofware"] == employer["cty abc softwarre"] == "abc software co., ltd"
    assert employer["dai phat jsc"] == employer["đại phát"] != employer["đại phúc"]
    assert employer["công ty cổ phần"] == "công ty cổ phần" != employer["co phan"]
    assert employer["việt nam bechnology"] == "việt nam bechnology"


def test_random_names(spark):
    rng = random.Random(8)
    stems = ["solution", "solutions", "softwares", "software", "minhphat", "đạiviệt", "hoà", "abc", "ltd", "công", "ty", "data2go", "ânphước", "anphuoc"]

    def spoil(word):
        i = rng.randrange(len(word))
        return rng.choice([word, word, word[:i] + word[i + 1:], word[:i] + rng.choice("abos") + word[i:], word[:i] + rng.choice("aeou") + word[i + 1:]])

    names = {" ".join(spoil(w) for w in rng.choices(stems, k=rng.randrange(1, 4))).strip() for _ in range(500)} - {""}
    assert identified(spark, names) == direct(names)


def test_accents_of_every_script(spark):
    texts = ["Đường Âu Cơ", "été", "Ångström ü ß", "Йод ёлка", "ứng", "中文 한글", "ΐ"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(identities.without_accents("t").alias("p")).collect()
    def plain(text):
        out = unicodedata.normalize("NFD", text.replace("Đ", "D").replace("đ", "d"))
        return unicodedata.normalize("NFC", "".join(c for c in out if unicodedata.category(c) != "Mn"))
    assert [r.p for r in got] == [plain(t) for t in texts]


def test_components(spark):
    links = [(i, i + 1) for i in range(60)] + [(100 + (i * 37) % 64, 100 + (i * 37 + 37) % 64) for i in range(63)] + [(500, i) for i in range(501, 540)] + [(7, 7)]
    got = dict(map(tuple, smallest_reachable(spark.createDataFrame(links, "a int, b int")).collect()))
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 164), 100), **dict.fromkeys(range(500, 540), 500)}
    assert smallest_reachable(spark.createDataFrame([], "a int, b int")).count() == 0
