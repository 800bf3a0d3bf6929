"""Near-duplicates by SimHash, searched with vantage-point trees.

A document's fingerprint has 64 bits, each set if more than half of its word
shingles have that bit set in their hash. Two documents are linked when
their fingerprints differ in at most ``max_bits`` bits; linked documents form
groups.

Search. If two fingerprints differ in at most 3 of 64 bits, their upper or
their lower halves differ in at most 1. Each half has a vantage-point tree:
a node splits by Hamming distance to a vantage point at a radius, and by the
triangle inequality a search within r bits needs the inner branch only if its
own distance is at most radius + r, the outer one only if it exceeds
radius - r. A fingerprint lives in one shard per tree and also visits every
shard whose boundary lies within r of it; full fingerprints are compared
there, so all pairs in range are found and none beyond. Searching halves at a
third of the distance makes far fewer visits than a tree over all 64 bits.

Trees are built from a bounded sample and only decide where fingerprints
meet. A shard that is overfull, because many fingerprints are alike, is cut
into cells for each pair of its blocks. A cell returns a spanning forest of
its links, not the links, so large groups stay linear.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsignal.llm.common import column, free_name, id_key, text_or_empty, with_computed, written
from jobsignal.llm.components import connected_components

SAMPLE = 50_000  # fingerprints a tree is built from, at most
SHARD = 2_000  # distinct fingerprints a shard is meant to own
BLOCK = 40_000  # fingerprints a cell takes from a shard, at most

_hash = partial(xxhash.xxh64_intdigest, seed=42)
_LANES = np.uint64(0x0101010101010101)


def _shingle_hashes(text: bytes, words: int) -> np.ndarray:
    """Hashes of a text's word shingles; bytes methods lower-case and split on ASCII only."""
    tokens = text.lower().split()
    if not tokens:
        return np.empty(0, np.uint64)
    if len(tokens) < words:
        return np.array([_hash(b" ".join(tokens))], np.uint64)
    shingles = map(b" ".join, zip(*[tokens[i:] for i in range(words)]))
    return np.fromiter(map(_hash, shingles), np.uint64, len(tokens) - words + 1)


def simhash(hashes: np.ndarray) -> int:
    """Bits set in more than half of the hashes.

    Eight bits are counted at a time, one per byte of a 64-bit word, in runs
    of 255 hashes so that no byte overflows.
    """
    n = len(hashes)
    if not n:
        return 0
    starts = np.arange(0, n, 255)
    ones = np.empty((8, 8), np.int64)  # [shift, byte]
    for shift in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(shift)) & _LANES, starts)
        ones[shift] = sums.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = np.packbits((ones.T.reshape(-1) * 2 > n), bitorder="little")
    return int(bits.view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, text_col="text", name="simhash", words: int = 3) -> DataFrame:
    """``docs`` plus its texts' fingerprints as a long holding the 64 bits; NULL and wordless texts give 0."""
    def marks(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.large_binary())
        bits = np.fromiter((simhash(_shingle_hashes(t.as_py() or b"", words)) for t in texts), np.uint64, len(texts))
        return pa.array(bits.view(np.int64))

    return with_computed(docs, text_col, name, T.LongType(), marks)


def build_tree(points: np.ndarray, leaves: int, radius: int) -> list[tuple]:
    """Nodes (vantage point, split radius, inner, outer) in a list; a negative child -k is leaf k - 1.

    Of a few candidate vantage points and splits, a node takes the one whose
    boundary the fewest points have to cross, so long as both sides hold a
    fair share.
    """
    rng = np.random.default_rng(7)
    nodes: list = []
    leaf = [0]

    def grow(part: np.ndarray, share: int) -> int:
        if share > 1 and len(part) > 16:
            best = None
            for vantage in rng.choice(part, 8):
                far = np.bincount(np.bitwise_count(part ^ vantage), minlength=66)
                inner = np.cumsum(far)
                for cut in np.nonzero((inner >= 0.3 * len(part)) & (inner <= 0.7 * len(part)))[0]:
                    crossing = far[max(0, cut - radius + 1):cut + radius + 1].sum()
                    if best is None or crossing < best[0]:
                        best = (crossing, vantage, int(cut), inner[cut] / len(part))
            if best:
                _, vantage, cut, size = best
                at = len(nodes)
                nodes.append(None)
                near = np.bitwise_count(part ^ vantage) <= cut
                inside = min(share - 1, max(1, round(share * size)))
                nodes[at] = (int(vantage), cut, grow(part[near], inside), grow(part[~near], share - inside))
                return at
        leaf[0] += 1
        return -leaf[0]

    root = grow(points, leaves)
    return nodes if root == 0 else []


def route(nodes: list[tuple], points: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(rows, whether the leaf owns them, leaf) for every leaf that a search within ``radius`` has to visit."""
    stack = [(0 if nodes else -1, np.arange(len(points)), np.ones(len(points), bool))]
    while stack:
        at, rows, own = stack.pop()
        if not len(rows):
            continue
        if at < 0:
            yield rows, own, -at - 1
            continue
        vantage, cut, inner, outer = nodes[at]
        far = np.bitwise_count(points[rows] ^ np.uint64(vantage)).astype(np.int64)
        for child, seen, inside in ((inner, far - radius <= cut, far <= cut), (outer, far + radius > cut, far > cut)):
            stack.append((child, rows[seen], (own & inside)[seen]))


def spanning_links(points: np.ndarray, own: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links joining all points that pairs within ``max_bits``, one of them owned, connect: each point to its group's first."""
    parent = np.arange(len(points))

    def find(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    owners = np.nonzero(own)[0]
    for start in range(0, len(owners), 64):
        some = owners[start:start + 64]
        close = np.bitwise_count(points[some, None] ^ points[None, :]) <= max_bits
        for i in np.nonzero(close.sum(axis=1) > 1)[0]:
            others = np.nonzero(close[i])[0]
            above = np.unique(parent[others])
            roots = {find(int(j)) for j in above}
            first = min(roots)
            for j in roots:
                parent[j] = first
            parent[others] = first
    roots = np.array([find(i) for i in range(len(points))], np.int64)
    linked = roots != np.arange(len(points))
    return points[linked], points[roots[linked]]


def near_links(marks: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``mark``) within ``max_bits`` of each other."""
    if not 0 <= max_bits <= 31:
        raise ValueError("max_bits is between 0 and 31")
    radius = max_bits // 2
    total = marks.count()
    share = min(1.0, SAMPLE / max(total, 1))
    sample = marks.where(F.pmod(F.xxhash64("mark"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).limit(2 * SAMPLE)
    seen = np.array([r[0] for r in sample.collect()], np.int64).view(np.uint64)
    halves = (np.uint64(32), np.uint64(0))
    low = np.uint64(0xFFFFFFFF)
    trees = [build_tree(np.unique((seen >> h) & low), max(1, total // SHARD), radius) for h in halves]
    trees = marks.sparkSession.sparkContext.broadcast(trees)  # one node per shard

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            points = batch["mark"].to_numpy(np.int64).view(np.uint64)
            for tree, half in enumerate(halves):
                for rows, own, leaf in route(trees.value[tree], (points >> half) & low, radius):
                    yield pd.DataFrame({"shard": 2 * leaf + tree, "mark": points[rows].view(np.int64), "own": own})

    visits = written(marks.mapInPandas(visit, "shard long, mark long, own boolean"), "visits")
    blocks = visits.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    # Every pair of a shard's blocks is one cell; block i goes to the cells (i, j) and (j, i).
    block = F.pmod(F.xxhash64("mark"), F.col("blocks")).cast("int")
    cells = (visits.join(blocks, "shard").withColumn("block", block)
             .select("shard", "mark", "own", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("shard", "mark", "own", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        a, b = spanning_links(cell["mark"].to_numpy(np.int64).view(np.uint64), cell["own"].to_numpy(bool), max_bits)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    return cells.groupBy("shard", "i", "j").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col="doc_id", text_col="text", words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: id, fingerprint (16 hex digits) and component_id, the smallest id of its group.

    NULL, empty and wordless texts have the fingerprint zero and are linked
    like any other. Repeated rows give repeated rows. A NULL id is never a
    component's id unless all of its ids are NULL. An empty table gives an
    empty result; other columns are ignored.
    """
    plain = docs.select(column(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    marked = written(with_fingerprint(plain, "text", "mark", words).select("id", "mark"), "simhash")
    groups = marked_groups(marked, max_bits)
    return (marked.join(groups, "mark")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"),
                    F.col("first.id").alias("component_id")))


def marked_groups(marked: DataFrame, max_bits: int) -> DataFrame:
    """(mark, first): the smallest (id, mark) of each fingerprint's group, ids before NULL."""
    smallest = F.struct(F.col("id").isNull().alias("no_id"), "id", "mark")
    marks = written(marked.groupBy("mark").agg(F.min("id").alias("id")), "marks")
    roots = connected_components(near_links(marks.select("mark"), max_bits)).withColumnRenamed("node", "mark")
    rooted = marks.join(roots, "mark", "left").select("mark", "id", F.coalesce("root", "mark").alias("root"))
    first = rooted.groupBy("root").agg(F.min(smallest).alias("first"))
    return written(rooted.join(first, "root").select("mark", "first"), "groups")


def drop_near_duplicates(docs: DataFrame, id_col="doc_id", text_col="text", words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` that stay, one per group, with all their columns: the one with the smallest id.

    Rows that tie on id and fingerprint are told apart by a hash of the whole row.
    """
    mark, row = free_name(docs, "mark"), free_name(docs, "row")
    marked = written(with_fingerprint(docs, text_col, mark, words), "simhash_rows")
    groups = marked_groups(marked.select(column(id_col).alias("id"), column(mark).alias("mark")), max_bits)
    stays = groups.select("first").distinct().select("first.mark", id_key(F.col("first.id")).alias("who"))
    rows = marked.select(F.struct(*[column(c) for c in docs.columns]).alias(row), column(mark).alias("mark"), id_key(column(id_col)).alias("who"))
    tied = Window.partitionBy("mark", "who").orderBy(F.xxhash64(row))
    return (rows.join(stays, ["mark", "who"]).withColumn("place", F.row_number().over(tied)).where("place = 1")
            .select(*[F.col(row).getField(c).alias(c) for c in docs.columns]))
