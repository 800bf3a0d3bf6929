"""Bulk-load files of search documents as a Spark data source, ``bulk_documents``.

Each task writes one file under a name of its own. The files count once the
whole write has succeeded and a list of them is put beside them. What a failed
attempt, a repeated task or a stopped job leaves behind is on no list, so
readers find each document once::

    spark.dataSource.register(BulkDocuments)
    lines.write.format("bulk_documents").mode("append").save(path)
    spark.read.format("bulk_documents").load(path)

``append`` adds to what the folder holds; ``overwrite`` makes readers see the
new files alone. No file is removed. Rows are single texts, an action line
and a document line each, as ``sinks.documents.bulk_lines`` makes them.
"""

from __future__ import annotations

import io
import json
import sys
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage
from pyspark.sql.types import Row, StructType

# Tasks get this module by value, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTS = "_lists"


@dataclass
class WrittenFile(WriterCommitMessage):
    name: str
    documents: int


@dataclass
class BulkFile(InputPartition):
    name: str


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def committed_files(path: str) -> list[str]:
    """Names of the files that count, from the lists of complete writes in their order."""
    files, root = _open(path)
    lists = [f.path for f in files.get_file_info(fs.FileSelector(f"{root}/{LISTS}", allow_not_found=True)) if f.path.endswith(".json")]
    names: list[str] = []
    for name in sorted(lists):
        with files.open_input_stream(name) as stream:
            written = json.loads(stream.read())
        names = written["files"] if written["replaces"] else names + written["files"]
    return names


class BulkWriter(DataSourceWriter):
    def __init__(self, path: str, overwrite: bool):
        self.path, self.overwrite = path, overwrite

    def write(self, rows: Iterator[Row]) -> WrittenFile:
        files, root = _open(self.path)
        name, documents = f"{uuid.uuid4().hex}.ndjson", 0
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{name}") as out:
            for (text,) in rows:
                out.write(text.encode() + b"\n")
                documents += 1
        return WrittenFile(name, documents)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        """List the files of the successful attempt of each task, under a name that readers see only when it is complete."""
        files, root = _open(self.path)
        files.create_dir(f"{root}/{LISTS}", recursive=True)
        name = f"{root}/{LISTS}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        with files.open_output_stream(f"{name}.part") as out:
            out.write(json.dumps({"replaces": self.overwrite, "files": [m.name for m in messages if m and m.documents]}).encode())
        files.move(f"{name}.part", f"{name}.json")

    def abort(self, messages: list[WrittenFile | None]) -> None:
        """Nothing to undo: files on no list don't count."""


class BulkReader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[BulkFile]:
        return [BulkFile(name) for name in committed_files(self.path)] or [BulkFile("")]

    def read(self, partition: BulkFile) -> Iterator[tuple[str, str]]:
        if not partition.name:
            return
        files, root = _open(self.path)
        with files.open_input_file(f"{root}/{partition.name}") as stream:
            lines = io.BufferedReader(stream)
            for action, document in zip(lines, lines):
                yield action.decode().rstrip("\n"), document.decode().rstrip("\n")


class BulkDocuments(DataSource):
    @classmethod
    def name(cls) -> str:
        return "bulk_documents"

    def schema(self) -> str:
        return "action string, document string"

    def writer(self, schema: StructType, overwrite: bool) -> BulkWriter:
        return BulkWriter(self.options["path"], overwrite)

    def reader(self, schema: StructType) -> BulkReader:
        return BulkReader(self.options["path"])
