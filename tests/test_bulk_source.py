"""The bulk-load data source: what counts after failures, repeats, additions and replacements."""

import json
import os

import pytest
from pyspark.sql import functions as F

from jobsignal.plans import export
from jobsignal.sinks import documents as docs
from jobsignal.sinks.bulk_source import BulkDocuments, BulkWriter, committed_files


@pytest.fixture
def source(spark):
    spark.dataSource.register(BulkDocuments)
    return spark


def lines(df):
    return docs.bulk_lines(docs.json_documents(df, keep=["id"]), "numbers", id_col="id")


def stored(source, path):
    return sorted(json.loads(r.document)["id"] for r in source.read.format("bulk_documents").load(path).collect())


def write(df, path, mode="append"):
    lines(df).write.format("bulk_documents").mode(mode).save(path)


def test_round_trip_additions_and_replacement(source, tmp_path):
    path = str(tmp_path / "bulk")
    write(source.range(50).repartition(4), path)
    assert stored(source, path) == list(range(50))
    row = source.read.format("bulk_documents").load(path).where("document like '%:7}'").first()
    assert json.loads(row.action) == {"index": {"_index": "numbers", "_id": "7"}}
    write(source.range(50, 55), path)
    assert stored(source, path) == list(range(55))
    write(source.range(3), path, "overwrite")
    assert stored(source, path) == [0, 1, 2]
    write(source.range(0), path)
    assert stored(source, path) == [0, 1, 2]


def test_all_postings_are_exported_once(source, sf_small):
    got = sorted(r.document for r in export.bulk_source_export(source, sf_small).collect())
    assert got == sorted(r.document for r in export.json_documents(source, sf_small).collect()) and got


def test_a_failed_write_leaves_nothing_that_counts(source, tmp_path):
    path = str(tmp_path / "bulk")
    write(source.range(5), path)
    broken = source.range(40).repartition(4).withColumn("id", F.when(F.col("id") == 33, F.raise_error(F.lit("made to fail"))).otherwise(F.col("id")).cast("long"))
    with pytest.raises(Exception, match="made to fail"):
        write(broken, path)
    assert stored(source, path) == list(range(5))
    write(source.range(5, 40), path)
    assert stored(source, path) == list(range(40))


def test_a_repeated_task_counts_once(tmp_path):
    """A task that wrote its file twice, as after a lost executor; only the attempt reported to the driver counts."""
    writer = BulkWriter(str(tmp_path / "bulk"), overwrite=False)
    writer.write(iter([("{}\n{}",)]))
    writer.commit([writer.write(iter([("{}\n{}",)])), None])
    assert len([f for f in os.listdir(tmp_path / "bulk") if f.endswith(".ndjson")]) == 2
    assert len(committed_files(str(tmp_path / "bulk"))) == 1
