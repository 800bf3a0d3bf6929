"""Packing documents into fixed-length token sequences, best fit first.

Each task tokenizes the documents it reads and packs them among themselves:
pieces in decreasing order of length, each into the open sequence that it
fills most tightly. A segment tree over the possible remaining capacities
finds that sequence in a number of steps logarithmic in the sequence length.
Nothing is shuffled, and a task holds one small record per piece, no texts.

Where the order of documents matters, such as that of a mix of sources, they
are tokenized first, and short stretches of the ordered counts are packed.
"""

from __future__ import annotations

import array
import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from jobsignal.llm.common import column, text_or_empty

# How byte-level vocabularies split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STRETCH = 1_024  # sequences' worth of consecutive documents that are packed among themselves
OUTPUT = "doc_id {id}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


@lru_cache(maxsize=2)
def byte_level_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary file (JSON) as an encoder; the strings of its special tokens encode to their ids."""
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    # The file writes printable bytes as themselves and the others, in order, as code points from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in saved["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): rank for token, rank in saved["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.leaves)  # open sequences below each node
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _change(self, capacity: int, by: int) -> None:
        node = self.leaves + capacity
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, sequence: int, capacity: int) -> None:
        self.open[capacity].append(sequence)
        self._change(capacity, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """Remove and return (sequence, capacity) with the least capacity of at least ``need``."""
        node, count = self.leaves + need, self.count
        if not count[node]:
            while node > 1 and (node & 1 or not count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if count[2 * node] else 2 * node + 1
        capacity = node - self.leaves
        self._change(capacity, -1)
        return self.open[capacity].pop(), capacity


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece, packing in decreasing order of length."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    bins, made = OpenSequences(capacity), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        found = bins.take_tightest(need) if need < capacity else None
        if found is None:
            found, made = (made, capacity), made + 1
        sequence[i], left = found
        offset[i] = capacity - left
        if left > need:
            bins.add(found[0], left - need)
    return sequence, offset


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be short."""
    first = length % capacity or min(length, capacity)
    return [(0, first), *((start, capacity) for start in range(first, length, capacity))]


@lru_cache(maxsize=2)
def plain_tokenizer(path: str) -> Tokenizer:
    """A slower encoder with the same results, which takes texts that the other refuses, such as a million spaces in a row."""
    return Tokenizer.from_file(path)


def _encoder(path: str, end_id: int):
    """A function from a text to its token ids and ``end_id``, as little-endian 32-bit numbers."""
    fast, end = byte_level_encoding(path), array.array("I", [end_id]).tobytes()

    def encode(text: str) -> bytes:
        try:
            ids = fast.encode(text, allowed_special="all")
        except ValueError:
            ids = plain_tokenizer(path).encode(text, add_special_tokens=False).ids
        return array.array("I", ids).tobytes() + end

    return encode


def _placed(ids: pa.ChunkedArray, pieces: np.ndarray, sequence: np.ndarray, offset: np.ndarray) -> pa.Table:
    """Output rows; ``pieces`` has the columns document number, piece, start, length and checksum."""
    keys = ids.take(pa.array(pieces[:, 0])).combine_chunks()
    return pa.table([keys, pa.array(pieces[:, 1].astype(np.int32)), *[pa.array(c) for c in (*pieces.T[2:], sequence, offset)]],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])


def _tokenizer_path(tokenizer: str | None) -> str:
    return tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2,
                   id_col="doc_id", text_col="text") -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids followed by ``end_id``; NULL and empty texts
    are that one id. Documents longer than ``capacity`` are cut into full
    pieces, the first of which may be shorter. ``ids_crc32`` is the checksum
    of a piece's ids as little-endian 32-bit numbers. ``tokenizer`` is a
    byte-level BPE file that every executor can open, by default
    ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names. Repeated rows
    are packed as often as they occur, NULL ids stay NULL, an empty table
    gives no rows, and other columns are ignored.
    """
    path = _tokenizer_path(tokenizer)
    plain = docs.select(column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    id_type = plain.schema["doc_id"].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path, end_id)
        ids, pieces = [], array.array("q")  # document number, piece, start, length, checksum
        n = 0
        for batch in batches:
            ids.append(batch.column(0))
            for text in batch.column(1):
                tokens = encode(text.as_py())
                for piece, (start, length) in enumerate(cut(len(tokens) // 4, capacity)):
                    pieces.extend((n, piece, start, length, zlib.crc32(tokens[4 * start:4 * (start + length)])))
                n += 1
        if not n:
            return
        table = np.frombuffer(pieces, np.int64).reshape(-1, 5)
        sequence, offset = best_fit(table[:, 3], capacity)
        sequence += TaskContext.get().partitionId() << 32
        yield from _placed(pa.chunked_array(ids), table, sequence, offset).to_batches(max_chunksize=50_000)

    return plain.mapInArrow(pack, OUTPUT.format(id=id_type.simpleString()))


def token_counts(docs: DataFrame, tokenizer: str | None = None, capacity: int = 1024, end_id: int = 2,
                 id_col="doc_id", text_col="text", source_col="source") -> DataFrame:
    """One row per document: doc_id, source, tokens and the checksums of its pieces; all that packing needs to know."""
    path = _tokenizer_path(tokenizer)
    plain = docs.select(column(id_col).alias("doc_id"), column(source_col).alias("source"), text_or_empty(text_col).alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(path, end_id)
        for batch in batches:
            counts, checksums = [], []
            for text in batch.column(2):
                tokens = encode(text.as_py())
                counts.append(len(tokens) // 4)
                checksums.append([zlib.crc32(tokens[4 * start:4 * (start + length)]) for start, length in cut(counts[-1], capacity)])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64()), pa.array(checksums, pa.list_(pa.int64()))],
                                             names=["doc_id", "source", "tokens", "checksums"])

    kinds = [plain.schema[c].dataType.simpleString() for c in ("doc_id", "source")]
    return plain.mapInArrow(measure, "doc_id {}, source {}, tokens long, checksums array<long>".format(*kinds))


def pack_in_order(counts: DataFrame, capacity: int = 1024) -> DataFrame:
    """The pieces of ``token_counts`` rows, as ``pack_documents`` returns them, in sequences that follow the rows' order.

    Partitions are taken in turn and the rows of each as they come.
    Consecutive documents of about ``STRETCH`` sequences are packed among
    themselves, and ``sequence_id`` rises from one such stretch to the next;
    within a stretch it rises with the first document of each sequence.
    ``capacity`` is the one the rows were counted with.
    """
    enough = STRETCH * capacity

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = TaskContext.get().partitionId() << 32
        ids, pieces, tokens = [], array.array("q"), 0

        def placed() -> tuple[pa.Table, int]:
            table = np.frombuffer(pieces, np.int64).reshape(-1, 5)
            sequence, offset = best_fit(table[:, 3], capacity)
            _, first = np.unique(sequence, return_index=True)
            rank = np.empty(len(first), np.int64)
            rank[np.argsort(first)] = np.arange(len(first))
            return _placed(pa.chunked_array(ids), table, made + rank[sequence], offset), len(first)

        n = 0
        for batch in batches:
            begun = 0  # first row of the batch that belongs to the open stretch
            for row, (length, checksums) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                for piece, ((start, size), checksum) in enumerate(zip(cut(length, capacity), checksums)):
                    pieces.extend((n, piece, start, size, checksum))
                n, tokens = n + 1, tokens + length
                if tokens >= enough:
                    ids.append(batch.column(0).slice(begun, row + 1 - begun))
                    table, used = placed()
                    yield from table.to_batches(max_chunksize=50_000)
                    made, begun = made + used, row + 1
                    ids, pieces, n, tokens = [], array.array("q"), 0, 0
            ids.append(batch.column(0).slice(begun))
        if n:
            yield from placed()[0].to_batches(max_chunksize=50_000)

    kind = counts.schema["doc_id"].dataType.simpleString()
    return counts.select("doc_id", "tokens", "checksums").mapInArrow(pack, OUTPUT.format(id=kind))
