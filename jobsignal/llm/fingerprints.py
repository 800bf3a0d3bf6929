"""Document fingerprints by a homomorphic multiset hash.

A fingerprint is a vector of 68 numbers, each kept modulo a power of two. It
is the sum of the vectors of the document's paragraphs, so their order does
not matter, documents with the same paragraphs have equal fingerprints, and
a paragraph is inserted or deleted by adding or subtracting its vector.

A paragraph's vector is itself a sum, over the paragraph as a whole and over
its pairs of neighbouring words. Four numbers add up the halves of two hashes
and tell different multisets apart. The other 64 add +1 or -1 for each bit of
the hash: their angle estimates how much two documents have in common, also
when a paragraph was changed only in part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.common import column, text_or_empty

EXACT, SIGNS = 4, 64
EXACT_MODULUS, SIGN_MODULUS = 1 << 32, 1 << 24


def _elements(paragraph: Column) -> Column:
    """Hashes of a paragraph and of its pairs of neighbouring words, the first of which has none before it."""
    words = F.split(paragraph, "[ \\t\\r]+")
    before = F.concat(F.array(F.lit("\n")), F.slice(words, F.lit(1), F.size(words) - 1))
    return F.concat(F.array(F.xxhash64(paragraph)), F.zip_with(before, words, lambda a, b: F.xxhash64(a, b)))


def fingerprint_rows(texts: DataFrame, keys: list[str], text_col="text") -> DataFrame:
    """``keys`` and ``lanes`` (array of long), one row per distinct key; the texts of a key are summed.

    If ``texts`` is already partitioned by some of the keys nothing is
    shuffled; otherwise only sums are. Sums are taken 32 bits apart, two in a
    64-bit number, which is exact up to two billion words.
    """
    paragraphs = texts.select(*[column(k) for k in keys], F.explode(F.split(text_or_empty(text_col), "\n")).alias("_p"))
    elements = paragraphs.select(*[column(k) for k in keys], F.explode(_elements(F.col("_p"))).alias("_h"))
    h, again = F.col("_h"), F.xxhash64("_h")
    low = F.lit(EXACT_MODULUS - 1)
    pair = F.lit((1 << 32) + 1)
    sums = [F.count(F.lit(1)).alias("_n")]
    sums += [F.sum(part).alias(f"_e{i}") for i, part in enumerate((h.bitwiseAND(low), F.shiftrightunsigned(h, 32),
                                                                  again.bitwiseAND(low), F.shiftrightunsigned(again, 32)))]
    sums += [F.sum(F.shiftrightunsigned(h, k).bitwiseAND(pair)).alias(f"_s{k}") for k in range(SIGNS // 2)]
    summed = elements.groupBy(*[column(k) for k in keys]).agg(*sums)
    exact = [F.pmod(F.col(f"_e{i}"), F.lit(EXACT_MODULUS)) for i in range(EXACT)]
    ones = [F.col(f"_s{k}").bitwiseAND(low) for k in range(SIGNS // 2)] + [F.shiftrightunsigned(f"_s{k}", 32) for k in range(SIGNS // 2)]
    signs = [F.pmod(2 * c - F.col("_n"), F.lit(SIGN_MODULUS)) for c in ones]
    return summed.select(*[column(k) for k in keys], F.array(*exact, *signs).alias("lanes"))


def combine(lanes: Column, other: Column, sign: int = 1) -> Column:
    """The fingerprint after inserting (``sign`` 1) or deleting (-1) the paragraphs of ``other``."""
    def part(start: int, size: int, modulus: int) -> Column:
        return F.zip_with(F.slice(lanes, start, size), F.slice(other, start, size), lambda a, b: F.pmod(a + sign * b, F.lit(modulus)))
    return F.concat(part(1, EXACT, EXACT_MODULUS), part(EXACT + 1, SIGNS, SIGN_MODULUS))


def to_hex(lanes: Column) -> Column:
    """A fingerprint as text, 416 hex digits."""
    exact = F.transform(F.slice(lanes, 1, EXACT), lambda x: F.lpad(F.hex(x), 8, "0"))
    signs = F.transform(F.slice(lanes, EXACT + 1, SIGNS), lambda x: F.lpad(F.hex(x), 6, "0"))
    return F.lower(F.array_join(F.concat(exact, signs), ""))


def likeness(lanes: Column, other: Column) -> Column:
    """0 to 1: the cosine of the signed parts, 1 for equal fingerprints and 0 for opposite ones."""
    def signed(x: Column) -> Column:
        values = F.slice(x, EXACT + 1, SIGNS)
        return F.transform(values, lambda v: F.when(v < SIGN_MODULUS // 2, v).otherwise(v - SIGN_MODULUS).cast("double"))

    def dot(x: Column, y: Column) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)

    a, b = signed(lanes), signed(other)
    size = F.sqrt(dot(a, a) * dot(b, b))
    cosine = F.when(size > 0, dot(a, b) / size).otherwise(F.lit(0.0))
    return F.when(lanes == other, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), cosine)))


def document_fingerprints(docs: DataFrame, id_col="doc_id", text_col="text") -> DataFrame:
    """One row per id: the id, ``fingerprint`` and ``lanes``.

    Paragraphs end at line feeds. NULL counts as empty text, which has a
    fingerprint like any other. Rows that share an id, or have none, are
    summed as if their paragraphs stood in one document. An empty table gives
    an empty result; other columns are ignored.
    """
    plain = docs.select(column(id_col).alias(id_col), column(text_col).alias("text"))
    return fingerprint_rows(plain, [id_col]).select(column(id_col), to_hex(F.col("lanes")).alias("fingerprint"), "lanes")
