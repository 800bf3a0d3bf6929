"""Phrase mining against a direct count of all phrases."""

import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from jobsignal.llm import phrases, queries

ROOT = Path(__file__).parents[2]
SCHEMA = "text string, lang string, phrase string, `n` int"  # the last two clash with columns of the result


def direct(rows, longest, least, top):
    counts = {}
    for text, lang, *_ in rows:
        count = counts.setdefault("und" if lang is None else lang, Counter())
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            count.update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 2 * a >= frequent[p[i:i + k]]}
        ranked = []
        for p, a in frequent.items():
            score, k = min((10 ** 6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            if p not in inside:
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        n = sum(a for p, a in count.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, le, r, n, -score) for i, (score, a, p, le, r) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Repeated rows, NULLs, empty texts, texts of punctuation, a long one, ties, and languages that share phrases."""
    rows = [("Machine learning is fun. New York, new\tYORK; É É é", "en", "x", 1)] * 7 + [(None, "en", "x", 1), ("", None, "x", 1), (".,;:!?\n\r", None, "x", 1)]
    rows += [("machine  learning\nis  not", None, None, None)] * 6 + [("a a a a a a", "fr\tca", "x", 1)] * 3
    rows += [(" ".join(f"w{i * i % 23}" for i in range(20_000)), "long", "x", 1)]
    return rows + [("san  francisco bay area " * 3 + f"t{i}", "en", "x", 1) for i in range(5)]


@pytest.mark.parametrize("sample", [0.0, 0.3, 1.0])
@pytest.mark.parametrize("longest", [2, 4])
def test_equals_direct_count_whatever_the_sample_proposes(spark, rows, sample, longest):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = phrases.collocations(docs, longest=longest, least=5, top=40, sample=sample).collect()
    assert sorted(map(tuple, got)) == direct(rows, longest, 5, 40)


def test_small_chunks_and_a_full_table_give_the_same(spark, rows, monkeypatch):
    """Chunks that end within a language, and a table of 64 bits that lets nearly everything through."""
    monkeypatch.setattr(phrases, "CHUNK", 50)
    monkeypatch.setattr(phrases, "TABLE_BITS", 6)
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA), least=5, top=40).collect()
    assert sorted(map(tuple, got)) == direct(rows, 3, 5, 40)


def test_memory_of_a_task_stays_small():
    """20 MB of made-up words, nearly all phrases different, in a process of its own."""
    count = """
import random, resource
import pyarrow as pa
from jobsignal.llm import phrases
rng = random.Random(3)
texts = [" ".join(str(rng.randrange(30_000)) for _ in range(3_500)).encode() for _ in range(1_000)]
batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(texts)), pa.array(texts)], names=["lang", "text"])
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
words = sum(n.sum() for chunk in phrases._chunks(iter([batch])) for n, *_ in chunk.phrases(1, None))
for chunk in phrases._chunks(iter([batch])):
    for _ in chunk.phrases(3, None):
        pass
print(words, (resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""
    words, megabytes = map(int, subprocess.run([sys.executable, "-c", count], capture_output=True, text=True, check=True, cwd=ROOT).stdout.split())
    assert words == 3_500_000 and megabytes < 250


def test_no_rows_and_scores_beyond_64_bits(spark):
    assert phrases.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    whole = "cast({} as decimal(15,0))".format(10 ** 13)
    assert spark.sql(f"select ({whole} * {whole} * 1000000BD) div ({whole} * {whole}) as score").first().score == 10 ** 6


def test_matches_reference_sql(spark, sf_medium):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{sf_medium}/documents.parquet')")
    want = sorted(con.sql(queries.COLLOCATIONS_SQL).fetchall())
    assert len(want) > 1000 and sorted(map(tuple, queries.phrase_collocations(spark, sf_medium).collect())) == want
