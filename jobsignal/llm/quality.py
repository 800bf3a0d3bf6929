"""A quality score learnt from preferences between documents.

Bradley-Terry model: the chance that one document is better than another is
the logistic function of the difference of their scores, and a score is
linear in features of the text. It is fitted on all pairs of a document marked
good and one marked poor. A quantile of the marked documents' scores then
becomes the threshold between keeping and rejecting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsignal.llm.common import column, free_name, text_or_empty, with_computed, written

CELLS = 512  # steps of the score by which marked documents are gathered
RIDGE = 1e-3  # keeps weights finite when every good document wins
KEEP_FROM = 0.3  # score of a document at the threshold

_SYMBOLS = b"#$%&*+<=>@\\^_`{|}~/"


def text_features(text: str) -> list[float]:
    """Shares of characters and words over the whole text; all 0 for an empty one."""
    raw = text.encode("utf-8", "replace")
    if not raw:
        return [0.0] * 10
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    size = len(raw)
    words = text.split()
    n = max(1, len(words))
    share = [counts[65:91].sum() / size, counts[48:58].sum() / size, counts[list(_SYMBOLS)].sum() / size,
             counts[33] / size, counts[124] / size, counts[[44, 46]].sum() / size, sum(map(eq, words, words[1:])) / n]
    used = counts[counts > 0] / size
    return [*(float(np.sqrt(s)) for s in share), float(-(used * np.log(used)).sum()) / 4,
            len(set(words)) / n ** 0.8, float(np.log1p(n)) / 10]


@dataclass(frozen=True)
class QualityModel:
    """``score`` is 0 to 1, and ``KEEP_FROM`` at the threshold."""

    weights: tuple[float, ...]
    centre: tuple[float, ...]
    scale: tuple[float, ...]
    threshold: float

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return (features - self.centre) / self.scale

    def raw(self, features: np.ndarray) -> np.ndarray:
        return self.scaled(features) @ np.array(self.weights)

    def score(self, features: np.ndarray) -> np.ndarray:
        margin = np.clip(self.raw(features) - self.threshold, -500, 500) + np.log(KEEP_FROM / (1 - KEEP_FROM))
        return 1 / (1 + np.exp(-margin))


class Cells(NamedTuple):
    """Documents of one mark, gathered by score: how many, and sums of their features and of the products of these."""

    count: np.ndarray
    sums: np.ndarray
    products: np.ndarray


def _gathered(marked: DataFrame, model: QualityModel, step: float, width: int) -> tuple[Cells, Cells, np.ndarray, np.ndarray]:
    """The poor and the good documents in cells ``step`` wide by their score, and the places of these cells.

    What comes to the driver is bounded by the number of cells, ``2 * CELLS``.
    """
    one, two = np.triu_indices(width)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2 * CELLS, 1 + width + len(one)))
        for batch in batches:
            features = model.scaled(batch.column(1).flatten().to_numpy().reshape(-1, width))
            place = np.clip(features @ np.array(model.weights) / step + CELLS / 2, 0, CELLS - 1).astype(np.int64)
            cell = place + CELLS * batch.column(0).to_numpy()
            values = np.column_stack([np.ones(len(cell)), features, features[:, one] * features[:, two]])
            for total, value in zip(totals.T, values.T):
                total += np.bincount(cell, value, minlength=len(totals))
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(list(totals[used]), pa.list_(pa.float64()))], names=["cell", "totals"])

    sums = [F.sum(F.col("totals")[i]) for i in range(1 + width + len(one))]
    rows = marked.mapInArrow(gather, "cell long, totals array<double>").groupBy("cell").agg(F.array(*sums).alias("totals")).orderBy("cell").toArrow()
    cell = rows["cell"].to_numpy()
    totals = rows["totals"].combine_chunks().flatten().to_numpy().reshape(len(cell), 1 + width + len(one))
    products = np.zeros((len(cell), width, width))
    products[:, one, two] = products[:, two, one] = totals[:, 1 + width:]
    poor, good = (Cells(totals[is_mark, 0], totals[is_mark, 1:1 + width], products[is_mark]) for is_mark in (cell < CELLS, cell >= CELLS))
    return poor, good, cell[cell < CELLS], cell[cell >= CELLS] - CELLS


def _newton_step(good: Cells, poor: Cells, weights: np.ndarray) -> np.ndarray:
    """What to add to the weights so that good documents win more of their pairs with poor ones: logistic loss over all pairs."""
    good_mean, poor_mean = good.sums / good.count[:, None], poor.sums / poor.count[:, None]
    margin = (good_mean @ weights)[:, None] - poor_mean @ weights
    lost = 1 / (1 + np.exp(np.clip(margin, -500, 500)))
    share = np.outer(good.count / good.count.sum(), poor.count / poor.count.sum())
    missed, unsure = share * lost, share * lost * (1 - lost)
    slope = missed.sum(axis=1) @ good_mean - missed.sum(axis=0) @ poor_mean - RIDGE * weights
    mixed = good_mean.T @ unsure @ poor_mean
    curve = np.tensordot(unsure.sum(axis=1) / good.count, good.products, 1) + np.tensordot(unsure.sum(axis=0) / poor.count, poor.products, 1) \
        - mixed - mixed.T + RIDGE * np.eye(len(weights))
    return np.linalg.solve(curve, slope)


def fit_model(marked: DataFrame) -> QualityModel:
    """Fit on every row of ``marked`` (mark, features). Without both marks there is no preference to learn and every document is kept.

    Pairs are not formed one by one: documents with nearly the same score meet
    all others alike, so tasks gather them in cells, and cells are compared.
    """
    width = len(text_features(""))
    model = QualityModel((0.0,) * width, (0.0,) * width, (1.0,) * width, -1.0)
    poor, good, *_ = _gathered(marked, model, 1.0, width)
    if not len(poor.count) or not len(good.count):
        return model
    size = poor.count.sum() + good.count.sum()
    centre = (poor.sums.sum(axis=0) + good.sums.sum(axis=0)) / size
    spread = np.sqrt(np.maximum(np.diagonal(poor.products.sum(axis=0) + good.products.sum(axis=0)) / size - centre ** 2, 0))
    model = replace(model, centre=tuple(centre.tolist()), scale=tuple(np.where(spread > 1e-6, spread, 1.0).tolist()))

    weights, step = np.zeros(width), 1.0
    for _ in range(25):
        poor, good, *_ = _gathered(marked, replace(model, weights=tuple(weights)), step, width)
        change = _newton_step(good, poor, weights)
        weights = weights + change
        products = (poor.products.sum(axis=0) + good.products.sum(axis=0)) / size
        step = 16 / CELLS * max(1e-6, float(np.sqrt(weights @ products @ weights)))  # cells reach 8 standard deviations to each side
        if np.abs(change).max() < 1e-3 * max(1.0, np.abs(weights).max()):
            break
    weights = weights.round(6)  # the order in which tasks end leaves no trace

    # The quantile that mistakes the smallest share of good plus poor documents.
    poor, good, poor_at, good_at = _gathered(marked, replace(model, weights=tuple(weights)), step, width)
    below = [np.concatenate([[0], np.bincount(at, cells.count, CELLS).cumsum()]) / cells.count.sum() for at, cells in ((good_at, good), (poor_at, poor))]
    wrong = below[0] + 1 - below[1]
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    return replace(model, weights=tuple(weights.tolist()), threshold=float((best[len(best) // 2] - CELLS / 2) * step))


def marked_features(docs: DataFrame, labels: DataFrame, id_col="doc_id", text_col="text", label_col="quality") -> DataFrame:
    """(mark, features) of all marked documents but those held out: ids whose crc32 is a multiple of 5.

    Texts are measured before they meet their marks, so no text is shuffled.
    """
    marks = labels.select(column(id_col).alias("id"), column(label_col).cast("int").alias("mark")).where("id is not null and mark in (0, 1)").distinct()
    texts = docs.select(column(id_col).alias("id"), text_or_empty(text_col).alias("text")).where(F.col("id").isNotNull() & ~held_out(F.col("id")))
    measured = with_computed(texts, "text", "features", T.ArrayType(T.DoubleType()),
                             lambda batch: pa.array([text_features(t.as_py()) for t in batch], pa.list_(pa.float64())))
    return written(measured.select("id", "features").join(marks, "id").select("mark", "features"), "quality")


def held_out(doc_id):
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def learn_quality(docs: DataFrame, labels: DataFrame, id_col="doc_id", text_col="text") -> QualityModel:
    """Learn from every marked document that is not held out; only sums over their features leave Spark."""
    return fit_model(marked_features(docs, labels, id_col, text_col))


def with_quality(docs: DataFrame, model: QualityModel, text_col="text", name="score") -> DataFrame:
    """``docs`` plus the score of each whole text; NULL counts as empty."""
    def score(texts: pa.Array) -> pa.Array:
        features = np.array([text_features(t.as_py() or "") for t in texts]).reshape(-1, len(model.weights))
        return pa.array(model.score(features))

    return with_computed(docs, text_col, name, T.DoubleType(), score)


def score_documents(docs: DataFrame, labels: DataFrame, id_col="doc_id", text_col="text") -> DataFrame:
    """One row per document: id, held_out, score, predicted.

    The score depends on the text alone. Repeated rows give repeated rows, a
    NULL id is not held out, and an empty table gives an empty result.
    """
    model = learn_quality(docs, labels, id_col, text_col)
    plain = docs.select(column(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return with_quality(plain, model).select(F.col("id").alias(id_col), F.coalesce(held_out(F.col("id")), F.lit(False)).alias("held_out"), "score",
                                             (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))


def drop_poor_documents(docs: DataFrame, labels: DataFrame, id_col="doc_id", text_col="text") -> DataFrame:
    """The rows of ``docs`` that score at least the threshold, with all their columns."""
    score = free_name(docs, "score")
    scored = with_quality(docs, learn_quality(docs, labels, id_col, text_col), text_col, score)
    return scored.where(F.col(score) >= KEEP_FROM).drop(score)
