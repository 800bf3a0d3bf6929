"""Tables that small batches are merged into without rewriting what is there.

Every merge writes its own rows as a new layer. Readers put the layers
together with the table's ``combine`` function, which must give the same rows
for any grouping and order of the layers. So that they stay few, a merge folds
its layer together with the newer ones that are no larger than what it has
gathered so far: layers then grow from new to old, their number with the
logarithm of the table, and each row is rewritten that many times at most.

A layer is a version folder (``sinks.versions``). One that holds others says
since when in its name, ``version=<time>-<hex>-since-<time>``, and readers
skip those; a merge stopped half-way leaves the table as it was. One writer
at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from jobsignal.sinks.versions import PREFIX, folder_bytes, new_version, newest_versions

_SINCE = "-since-"


def _made_at(folder: str) -> str:
    return folder.rsplit(PREFIX, 1)[1].split("-", 1)[0]


class LayeredTable:
    def __init__(self, spark: SparkSession, path: str, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.combine = spark, path, combine

    def layers(self) -> list[str]:
        """The folders that make up the table, newest first."""
        found: list[str] = []
        covered = None
        for folder in newest_versions(self.spark, self.path):
            if covered is None or _made_at(folder) < covered:
                found.append(folder)
                covered = folder.rpartition(_SINCE)[2] if _SINCE in folder else _made_at(folder)
        return found

    def _rows(self, layers: list[str]) -> DataFrame:
        rows = self.spark.read.parquet(*layers)
        return rows if len(layers) == 1 else self.combine(rows)

    def read(self) -> DataFrame:
        """The rows of the table; a single layer is read as it is, more are combined."""
        layers = self.layers()
        if not layers:
            raise FileNotFoundError(self.path)
        return self._rows(layers)

    def merge(self, rows: DataFrame) -> None:
        """Add rows that ``combine`` has already put together among themselves."""
        rows.write.parquet(new_version(self.path))
        newest, *older = self.layers()
        fold, gathered = [newest], folder_bytes(self.spark, newest)
        for layer in older:
            size = folder_bytes(self.spark, layer)
            if size > gathered:
                break
            fold.append(layer)
            gathered += size
        self._fold(fold)

    def compact(self) -> None:
        """Put all layers into one, so that readers have nothing to combine."""
        self._fold(self.layers())

    def _fold(self, layers: list[str]) -> None:
        if len(layers) > 1:
            oldest = layers[-1].rpartition(_SINCE)[2] if _SINCE in layers[-1] else _made_at(layers[-1])
            self._rows(layers).write.parquet(f"{new_version(self.path)}{_SINCE}{oldest}")
