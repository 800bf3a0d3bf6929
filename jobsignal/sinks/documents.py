"""Search documents and bulk-load export files.

A document is one JSON object per row, written by ``to_json`` on the
executors (no RDD or Python hop). NULL values stay as JSON null with their key
present, arrays stay arrays and timestamps become ISO-8601 UTC strings.

Bulk-load files hold two lines per document, an action naming the index (and
the document id when there is one, so a rerun replaces instead of adding)
then the document. A second export of the same run replaces the first, and an
export can supersede what other runs left in the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.sinks.versions import read_target, write_target

# to_json options: keep NULL fields, and write instants in UTC whatever the
# session time zone is.
DOCUMENT_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def document(columns) -> F.Column:
    return F.to_json(F.struct(*[F.col(c) for c in columns]), DOCUMENT_OPTIONS)


def json_documents(df: DataFrame, columns=None, keep=None) -> DataFrame:
    """Adds ``document``: a JSON object of ``columns`` (default all)."""
    columns = list(df.columns if columns is None else columns)
    keep = list(df.columns if keep is None else keep)
    return df.select(*keep, document(columns).alias("document"))


def bulk_lines(docs: DataFrame, index: str, id_col: str | None = None) -> DataFrame:
    """One text value per document: action line, newline, document line.

    With ``id_col`` the action carries the document id, so loading the file
    again replaces documents instead of duplicating them.
    """
    meta = [F.lit(index).alias("_index")]
    if id_col is not None:
        meta.append(F.col(id_col).cast("string").alias("_id"))
    action = F.to_json(F.struct(F.struct(*meta).alias("index")))
    return docs.select(F.concat(action, F.lit("\n"), F.col("document")).alias("value"))


def write_bulk_files(lines: DataFrame, path: str, supersede: bool = False) -> None:
    """Write bulk-load text files, replacing what this run exported there before, or superseding whatever is there."""
    folder, mode = write_target(lines.sparkSession, path, supersede)
    lines.write.mode(mode).text(folder)


def read_bulk_documents(spark, path: str) -> DataFrame:
    """(action, document) rows of a bulk-load folder written by ``write_bulk_files``.

    Action lines are the objects whose only key is the action; every other
    line is a document. ``action`` holds the action line's metadata struct
    as JSON; pairing is not needed since each folder holds one index.
    """
    lines = spark.read.text(read_target(spark, path)).where(F.col("value") != "")
    is_action = F.get_json_object("value", "$.index._index").isNotNull() & (
        F.json_object_keys("value") == F.array(F.lit("index")))
    return lines.select(F.col("value").alias("document"), is_action.alias("_action")) \
        .where(~F.col("_action")).select("document")
