"""Output folders: replaced within a run, or versioned.

Result folders hold one copy, which a second write of the same run replaces.
To a folder that other runs write as well, a result can be written so that it
supersedes what is there: as a version, which readers then take instead.
Tables that later runs extend are versioned instead: each write goes to a new
folder ``<path>/version=<id>``, ids growing with time; Spark's committer marks
a complete write with ``_SUCCESS``, and readers take the newest complete
version. A rerun therefore replaces what readers see, a write stopped
half-way is never read, and earlier versions stay on disk for the owner's
retention policy to remove.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

PREFIX = "version="
WHOLE = "-whole"


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(sc._jsc.hadoopConfiguration())


_made: set[tuple[str, str]] = set()


def save_mode(spark: SparkSession, path: str) -> str:
    """The save mode that makes a write to ``path`` replace what this run wrote there before.

    A folder that this run did not make is never overwritten: writing to one
    that exists already fails.
    """
    p, fs = _fs(spark, path)
    made = (spark.sparkContext.applicationId, str(p))
    if made in _made:
        return "overwrite"
    if not fs.exists(p):
        _made.add(made)
    return "errorifexists"


def write_target(spark: SparkSession, path: str, supersede: bool) -> tuple[str, str]:
    """(folder, save mode) for a result; ``supersede`` lets it take the place of anything written to ``path`` before."""
    return (new_version(path), "errorifexists") if supersede else (path, save_mode(spark, path))


def read_target(spark: SparkSession, path: str) -> str:
    """The folder that holds the current result written to ``path``."""
    return next(newest_versions(spark, path), path)


def new_version(path: str, whole: bool = False) -> str:
    """A fresh version folder under ``path``; later calls sort after earlier ones.

    ``whole`` marks a version that holds everything the ones before it hold.
    """
    return f"{path.rstrip('/')}/{PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}" + (WHOLE if whole else "")


def newest_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Complete version folders under ``path``, newest first; each is looked into only when it is asked for."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return
    for status in sorted(fs.listStatus(p), key=lambda status: status.getPath().getName(), reverse=True):
        folder = status.getPath()
        if folder.getName().startswith(PREFIX) and fs.exists(folder.suffix("/_SUCCESS")):
            yield f"{path.rstrip('/')}/{folder.getName()}"


def folder_bytes(spark: SparkSession, path: str) -> int:
    p, fs = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Complete version folders under ``path``, oldest first."""
    return sorted(newest_versions(spark, path))


def latest_version(spark: SparkSession, path: str) -> str:
    version = next(newest_versions(spark, path), None)
    if version is None:
        raise FileNotFoundError(f"no complete output under {path}")
    return version


def partition_dirs(spark: SparkSession, version: str, column: str) -> dict[str, str]:
    """``{value: folder}`` of the ``column=value`` partitions of one version."""
    p, fs = _fs(spark, version)
    out = {}
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(column + "="):
            out[name.split("=", 1)[1]] = f"{version}/{name}"
    return out


class PartitionedTable:
    """A table whose partitions are replaced one by one.

    A write puts whole partitions into a new version; the table is, for each
    partition, the newest complete version that holds it. Nothing is
    overwritten, so a write stopped half-way leaves the table as it was.
    """

    def __init__(self, spark: SparkSession, path: str, column: str):
        self.spark, self.path, self.column = spark, path, column

    def _folders(self) -> dict[str, str]:
        """Newest complete folder of each partition; looks no further back than the last ``compact``."""
        folders: dict[str, str] = {}
        for version in newest_versions(self.spark, self.path):
            folders = partition_dirs(self.spark, version, self.column) | folders
            if version.endswith(WHOLE):
                break
        return folders

    def partitions(self, values=None) -> DataFrame | None:
        """The rows of some partitions, or all; None if there are none yet."""
        folders = {k: f for k, f in self._folders().items() if values is None or k in values}
        if not folders:
            return None
        return self.spark.read.option("basePath", self.path).parquet(*sorted(folders.values())).drop("version")

    def replace(self, rows: DataFrame, *spread, whole: bool = False) -> None:
        """Replace the partitions that ``rows`` holds; ``spread`` columns split a partition into several files."""
        rows.repartition(self.column, *spread).write.partitionBy(self.column).parquet(new_version(self.path, whole))

    def compact(self) -> None:
        """Write all partitions as one new version, so readers list one folder per partition again."""
        rows = self.partitions()
        if rows is not None:
            self.replace(rows, whole=True)
