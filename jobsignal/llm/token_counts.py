"""Token counts of whole texts, without tokenizing most of their words.

Words between white space are independent of each other for a tokenizer that
drops white space. When a task starts, every string of the vocabulary is put
through the merges alone; those that come out as one token are whole tokens.
A word is split into pre-tokens by the tokenizer's own rules. Those that are
whole tokens count as one, and only the others are merged. What each short
word costs is remembered, so a frequent word is looked at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from jobsignal.llm.common import column, text_or_empty

WORD = re.compile(r"[^ \t-\r]+")
REMEMBERED, SHORT = 500_000, 40  # words whose cost a task keeps at a time, and their greatest length
LONG_TEXT = 1 << 22  # characters from which a text's words are not listed at once


class WordCosts(dict):
    """Word to its number of tokens, worked out when a word is first asked for."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        if self._encoded(" \n") or any(WORD.fullmatch(token) is None for token in self.special):
            raise ValueError(f"{path} does not drop white space, so its words cannot be counted one by one")
        self.whole = self._whole_tokens()

    def _encoded(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _whole_tokens(self) -> frozenset[str]:
        """Pre-tokens that the merges turn into exactly one token."""
        model, suffix = self.tokenizer.model, getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        words = (token.removesuffix(suffix) for token in self.tokenizer.get_vocab(with_added_tokens=False) if token.endswith(suffix))
        return frozenset(word for word in words if word and len(model.tokenize(word)) == 1)

    def cost(self, word: str) -> int:
        normal = self.tokenizer.normalizer.normalize_str(word) if self.tokenizer.normalizer else word
        if any(token in word or token in normal for token in self.special):
            return self._encoded(word)
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        return sum(1 if piece in self.whole else len(self.tokenizer.model.tokenize(piece)) for piece, _ in pieces)

    def __missing__(self, word: str) -> int:
        cost = self.cost(word)
        if len(word) <= SHORT:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = cost
        return cost

    def count(self, text: str) -> int:
        words = WORD.findall(text) if len(text) < LONG_TEXT else (match[0] for match in WORD.finditer(text))
        return sum(map(self.__getitem__, words))


@lru_cache(maxsize=1)
def word_costs(path: str) -> WordCosts:
    """One per Python worker, which serves many tasks."""
    return WordCosts(path)


def count_tokens(docs: DataFrame, tokenizer: str | None = None, limit: int = 2048, id_col="doc_id", text_col="text") -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens).

    Counts equal those of the ``tokenizers`` library without tokens added
    around a text; strings of special tokens within a text are those tokens.
    ``tokenizer`` is a vocabulary file that drops white space and that every
    executor can open, by default ``word_bpe_49k.json`` in the folder
    TOKENIZER_DIR names. NULL texts count as empty ones and have no tokens.
    Repeated rows and NULL ids stay, an empty table gives no rows, and other
    columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = docs.select(column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text")) \
        .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = word_costs(path)
        for batch in batches:
            counts = pa.array([costs.count(text.as_py()) for text in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), counts], names=["doc_id", "n_bytes", "n_tokens"])

    kind = plain.schema["doc_id"].dataType.simpleString()
    return plain.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
