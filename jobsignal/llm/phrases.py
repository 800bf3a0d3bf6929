"""Collocations: phrases whose words occur together more often than apart, by Toivonen's sampling method.

A sample of the documents proposes frequent phrases. A full pass then counts
every phrase whose parts were all proposed: the proposed phrases and their
negative border, the phrases just beyond them. If a phrase turns out frequent
that was not proposed, longer phrases around it were left uncounted; a further
pass counts just those, until no such phrase is left. The sample decides only
how much is counted in which pass, never the result.

These passes count hashes of phrases, as most phrases are rare and need no
name. Phrases that share a hash can only make it look more frequent, so a last
pass over the frequent ones counts them exactly, by their text.

Proposed phrases are kept as a bit table of fixed size that every task gets.
It may let a phrase through that was not proposed, which is then counted too,
but never stops one that was. Tasks turn words into numbers and count phrases
chunk by chunk, so that only one row per different phrase of a chunk is
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.llm.common import column, text_or_empty, written

BREAKS, SPACES = b".,;:!?\n\x0b\x0c\r", b" \t"  # what ends a piece of text, and what stands between the words of one
TABLE_BITS = 27  # logarithm of the number of bits in the table of proposed phrases: 16 MB
CHUNK = 4_000_000  # bytes of text that a task counts at a time; it takes up to 40 times as much memory

SHIFTS = 1, 33  # where the two bits that stand for a phrase in the table are taken from its hash
EVEN = np.uint64(2 ** 64 - 2)  # hashes of phrases are even
IS_BREAK, IS_WORD = np.zeros(256, bool), np.ones(256, bool)
IS_BREAK[list(BREAKS)] = True
IS_WORD[list(BREAKS + SPACES)] = False


def _numbered(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """A number for each value, and the different values in the order of their numbers."""
    encoded = values.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False), encoded.dictionary


def _words(text: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of a text, where each starts, and the piece of text that each is in."""
    data = np.frombuffer(text, np.uint8)
    inside = IS_WORD[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    offsets = np.zeros(len(starts) + 1, np.int32)
    np.cumsum(ends - starts, out=offsets[1:])
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    return words, starts, np.searchsorted(np.flatnonzero(IS_BREAK[data]), starts)


def _within(table: np.ndarray | None, marks: np.ndarray) -> np.ndarray:
    """Whether the table may hold each phrase; no table holds all."""
    if table is None:
        return np.ones(len(marks), bool)
    bits = (marks >> np.uint64(shift) & np.uint64(64 * len(table) - 1) for shift in SHIFTS)
    one, two = (table[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1) for bit in bits)
    return (one & two).astype(bool)


class Chunk:
    """The words of some texts, numbered by word and language."""

    def __init__(self, texts: list[bytes], langs: list[str]):
        words, starts, self.piece = _words(b"\n".join(texts).lower())
        lang_at, self.langs = _numbered(pa.array(langs, pa.string()))
        lang_at = lang_at[np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, side="right")]
        self.total = np.bincount(lang_at, minlength=len(self.langs))
        word_at, words = _numbered(words)
        self.at, both = _numbered(pa.array(word_at * np.int64(len(self.langs)) + lang_at))
        word, self.lang = np.divmod(both.to_numpy(), max(1, len(self.langs)))
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_pylist()), np.uint64, len(words))
        seeds = np.fromiter(map(xxhash.xxh3_64_intdigest, self.langs.to_pylist()), np.uint64, len(self.langs))
        self.marks = (hashes[word] ^ seeds[self.lang]) & EVEN
        self.words = words.take(pa.array(word)).cast(pa.string())

    def phrases(self, longest: int, table: np.ndarray | None, earlier: np.ndarray | None = None) -> Iterator[tuple]:
        """For each length, the different phrases whose parts are all in ``table``.

        Gives their counts, hashes, whether they are in the table, whether all
        their parts are in ``earlier`` too, and the number of the phrase one
        word shorter that each begins with, and of its last word.
        """
        at, marks, n = self.at, self.marks, np.bincount(self.at, minlength=len(self.marks))
        known = np.full(len(marks), earlier is not None)
        one = last = np.arange(len(marks))
        for length in range(1, longest + 1):
            proposed = _within(table, marks)
            yield n, marks, proposed, known, one, last
            # A phrase one word longer starts where two proposed phrases follow each other in a piece of text.
            usable = (at >= 0) & proposed[at] if len(proposed) else np.zeros(len(at), bool)
            places = np.flatnonzero(usable[:-1] & usable[1:] & (self.piece[:-1] == self.piece[1:]))
            same, keys = _numbered(pa.array(at[places] * np.int64(len(self.marks)) + self.at[places + length] if length < longest else [], pa.int64()))
            if not len(keys):
                return
            one, last = np.divmod(keys.to_numpy(), len(self.marks))
            somewhere = np.empty(len(keys), np.int64)
            somewhere[same] = places
            known = known & _within(earlier, marks)
            known = known[one] & known[at[somewhere + 1]]
            marks = ((marks[one] << np.uint64(17) | marks[one] >> np.uint64(47)) ^ self.marks[last]) & EVEN
            n, at = np.bincount(same), np.full(len(at), -1)
            at[places] = same


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    texts, langs, size = [], [], 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            texts.append(text.as_py())
            langs.append(lang)
            size += len(texts[-1])
            if size >= CHUNK:
                yield Chunk(texts, langs)
                texts, langs, size = [], [], 0
    if texts:
        yield Chunk(texts, langs)


def _count_hashes(texts: DataFrame, longest: int, table: Broadcast | None = None, earlier: Broadcast | None = None) -> DataFrame:
    """(mark, n) of the phrases whose parts are all in ``table``, but for those whose parts are all in ``earlier``.

    ``mark`` is the hash of a phrase; it is odd if no phrase can be missing because this one is not in the table.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            for length, (n, marks, proposed, known, *_) in enumerate(chunk.phrases(longest, *(t and t.value for t in (table, earlier))), 1):
                keys = (marks | (proposed | (length == longest)).astype(np.uint64)).view(np.int64)
                rows = pa.table([pa.array(keys[~known]), pa.array(n[~known])], names=["mark", "n"])
                yield from rows.to_batches(max_chunksize=100_000)

    return texts.mapInArrow(count, "mark long, n long").groupBy("mark").agg(F.sum("n").alias("n"))


def _count_texts(texts: DataFrame, longest: int, table: Broadcast) -> DataFrame:
    """(lang, phrase, n) of the phrases in ``table``, and of the empty phrase, which stands for all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            yield from _named(chunk.langs, pa.array([""] * len(chunk.langs)), chunk.total)
            before, lang, place = None, chunk.lang, None
            for n, _, proposed, _, one, last in chunk.phrases(longest, table.value):
                held = np.flatnonzero(proposed)
                phrases = chunk.words.take(pa.array(last[held]))
                if before is not None:
                    phrases = pc.binary_join_element_wise(before.take(pa.array(place[one[held]])), phrases, " ")
                yield from _named(chunk.langs.take(pa.array(chunk.lang[last[held]])), phrases, n[held])
                before, place = phrases, np.cumsum(proposed) - 1

    key = F.split("key", "\t", 2)  # phrases hold no tabs
    return texts.mapInArrow(count, "key string, n long").groupBy("key").agg(F.sum("n").alias("n")) \
        .select(key[1].alias("lang"), key[0].alias("phrase"), "n")


def _named(langs: pa.Array, phrases: pa.Array, n: np.ndarray) -> list[pa.RecordBatch]:
    return pa.table([pc.binary_join_element_wise(phrases, langs, "\t"), pa.array(n)], names=["key", "n"]).to_batches(max_chunksize=100_000)


def _with_phrases(table: np.ndarray | None, marks: DataFrame) -> np.ndarray:
    """``table`` with the bits of more phrases set. What comes to the driver is no larger than the table."""
    size = 1 << TABLE_BITS
    bits = F.array(*(F.shiftrightunsigned("mark", shift).bitwiseAND(F.lit(size - 1)) for shift in SHIFTS))
    words = marks.select(F.explode(bits).alias("bit")).groupBy(F.shiftright("bit", 6).cast("int").alias("at")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    table = np.zeros(size // 64, np.uint64) if table is None else table.copy()
    table[words["at"].to_numpy()] |= words["bits"].to_numpy().view(np.uint64)
    return table


def frequent_phrases(docs: DataFrame, longest: int = 3, least: int = 10, sample: float = 0.05, text_col="text", lang_col="lang") -> DataFrame:
    """(lang, phrase, n) of every phrase of up to ``longest`` words that occurs ``least`` times or more in its language.

    The empty phrase counts all words of a language. ``sample`` is the share
    of documents that proposes phrases, those that occur twice in it. Counting
    ends when all frequent phrases have been proposed, after ``longest``
    passes at most.
    """
    texts = docs.select(F.coalesce(column(lang_col).cast("string"), F.lit("und")).alias("lang"), text_or_empty(text_col).cast("binary").alias("text"))
    share = docs.sparkSession.sparkContext.broadcast
    seen = _count_hashes(texts.sample(fraction=sample, seed=11), longest - 1).where("n >= 2")
    table, earlier, found = _with_phrases(None, seen), None, []
    while True:
        counted = _count_hashes(texts, longest, share(table), None if earlier is None else share(earlier))
        found.append(written(counted.where(F.col("n") >= least), "phrases"))
        missed = found[-1].where("mark & 1 = 0")
        if missed.isEmpty():
            break
        table, earlier = _with_phrases(table, missed), table
    frequent = share(_with_phrases(None, reduce(DataFrame.union, found)))
    return written(_count_texts(texts, longest, frequent).where(F.col("n") >= least), "phrases")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000, sample: float = 0.05, text_col="text",
                 lang_col="lang") -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    Texts are lower-cased (A to Z) and split at punctuation and line ends into
    pieces, and those at spaces and tabs into words. A phrase of 2 to
    ``longest`` words that occurs ``a`` times, ``least`` or more, is cut in two
    parts that occur ``l`` and ``r`` times; its score is a * a / (l * r) in
    millionths, rounded down, at the cut where it is lowest (the first such).
    Phrases are left out when half of their occurrences or more lie in one
    longer phrase. ``n`` is the number of all words of the language. Ties in
    score go to the more frequent phrase, then to the first by its bytes.

    A NULL language is ``und``; NULL and empty texts hold no words. Repeated
    rows count as often as they occur, an empty table gives no rows, and other
    columns are ignored.
    """
    counts = frequent_phrases(docs, longest, least, sample, text_col, lang_col)
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w")).where(F.size("w") > 1)

    def part(start, size) -> Column:
        return F.array_join(F.slice("w", start, size), " ")

    size, k = F.size("w"), F.col("k")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")) \
        .select("lang", "phrase", "a", "k", part(F.lit(1), k).alias("left"), part(k + 1, size - k).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    whole = "cast({} as decimal(15,0))".format
    score = F.expr(f"({whole('a')} * {whole('a')} * 1000000BD) div ({whole('l')} * {whole('r')})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where(size > 2).select("lang", "a", "w", F.explode(F.sequence(F.lit(2), size - 1)).alias("k")) \
        .select("lang", "a", "w", "k", F.explode(F.sequence(F.lit(1), size - k + 1)).alias("start")) \
        .groupBy("lang", part(F.col("start"), k).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(inner, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 50 * a") \
        .select("lang", "phrase", "a", "cut.score", "cut.l", "cut.r")

    # The best of each part of a language, then the best of those.
    order = F.desc("score"), F.desc("a"), "phrase"
    share = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))).alias("share")
    best = kept.select("*", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
