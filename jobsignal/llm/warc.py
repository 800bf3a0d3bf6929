"""Web archives: writing pages as WARC records and reading capture histories back.

Records are written by Spark's text writer, whose line separator is the blank
line that ends a WARC record, so archives go to any file system Spark knows.
A payload that occurs again is stored once; later records revisit the first.

Reading streams through each archive and sorts its captures by URL key and
time: one run per archive, written as an index. The runs are then dealt into
ranges of the key and merged in each range with a loser tree, which gives the
capture histories of all URLs in one global order.
"""

from __future__ import annotations

import hashlib
import io
import zlib
from collections import defaultdict
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsignal.llm.common import column, text_or_empty, written

LEAST_BYTES = 100  # smaller payloads are never replaced by a revisit
RECORDS_PER_FILE = 4_000
CAPTURE = "urn:capture:"
INDEX = ("url_key string, captured_at string, capture string, url string, payload_bytes long, payload_digest string, "
         "record_type string, refers_to string, run string, place long")


def first_captures(payloads: DataFrame, salts: int) -> DataFrame:
    """(digest, salt, first): the smallest id with each payload, for each salt it occurs under."""
    parts = payloads.groupBy("digest", "salt").agg(F.min("id").alias("first"))
    return parts.select("digest", "salt", F.min("first").over(Window.partitionBy("digest")).alias("first"))


def records(pages: DataFrame, id_col="page_id", url_col="url", payload_col="html", captured_at: Column | None = None) -> DataFrame:
    """One WARC record (column ``value``, without its closing blank line) per page.

    NULL payloads are empty, NULL URLs too. Of equal payloads of at least
    ``LEAST_BYTES`` bytes the one with the smallest id is a response and the
    others revisit it.
    """
    salts = max(16, int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    address = text_or_empty(url_col)
    for mark, code in ((" ", "%20"), ("\r", "%0D"), ("\n", "%0A"), ("\t", "%09")):
        address = F.replace(address, F.lit(mark), F.lit(code))
    plain = pages.select(column(id_col).alias("id"), address.alias("url"), text_or_empty(payload_col).alias("payload"),
                         (F.to_timestamp(F.lit("2000-01-01")) if captured_at is None else captured_at).alias("at"))
    large = F.octet_length("payload") >= LEAST_BYTES
    keyed = plain.withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256)) \
        .withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(salts)))
    firsts = first_captures(keyed.where(large).select("id", "digest", "salt"), salts)
    linked = keyed.join(firsts, ["digest", "salt"], "left")
    revisit = F.col("first").isNotNull() & (F.col("id") != F.col("first"))

    http = F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n")
    block = F.when(revisit, http).otherwise(F.concat(http, F.col("payload")))
    fields = [F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, F.lit("revisit")).otherwise(F.lit("response")),
              F.lit(f"\r\nWARC-Record-ID: <{CAPTURE}"), F.coalesce(F.col("id").cast("string"), F.lit("")),
              F.lit(">\r\nWARC-Target-URI: "), F.col("url"),
              F.lit("\r\nWARC-Date: "), F.coalesce(F.date_format("at", "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("")),
              F.lit("\r\nWARC-Payload-Digest: sha256:"), F.col("digest"),
              F.lit("\r\nX-Payload-Length: "), F.octet_length("payload").cast("string"),
              F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                             f"\r\nWARC-Refers-To: <{CAPTURE}"), F.col("first").cast("string"), F.lit(">"))).otherwise(F.lit("")),
              F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "), F.octet_length(block).cast("string"),
              F.lit("\r\n\r\n"), block]
    return linked.select(F.concat(*fields).alias("value"))


def write_archives(pages: DataFrame, path: str, **columns) -> None:
    """Write gzip-compressed WARC files to a folder that does not exist yet."""
    (records(pages, **columns).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


class _Unzipped(io.RawIOBase):
    """Reads gzip data, of one or more members, a part at a time."""

    def __init__(self, data: bytes):
        self.data, self.at, self.unzip = data, 0, zlib.decompressobj(31)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while True:
            if self.unzip.eof:
                self.at -= len(self.unzip.unused_data)
                self.unzip = zlib.decompressobj(31)
            waiting = self.unzip.unconsumed_tail
            if not waiting:
                waiting = self.data[self.at:self.at + (1 << 16)]
                self.at += len(waiting)
            if not waiting:
                return 0
            part = self.unzip.decompress(waiting, len(buffer))
            if part:
                buffer[:len(part)] = part
                return len(part)


def read_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields with lower-case names, block) of each record of a gzip-compressed WARC file."""
    stream = io.BufferedReader(_Unzipped(archive), 1 << 18)
    while version := stream.readline():
        if not version.strip():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            fields[name.lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def url_key(url: str) -> str:
    """Host parts from the top level down, then path and query, so that a site's pages sort together."""
    try:
        parts = urlsplit(url)
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def index_archives(spark: SparkSession, path: str) -> DataFrame:
    """The sorted run of captures of each archive in a folder (``INDEX`` columns).

    Payload digests and lengths are computed from what is stored; a revisit
    has those of the record it refers to, which its header repeats.
    """
    def captures(name: str, archive: bytes) -> list[tuple]:
        found = []
        for fields, block in read_records(archive):
            kind = fields["warc-type"]
            if kind == "revisit":
                size, digest = int(fields["x-payload-length"]), fields["warc-payload-digest"].removeprefix("sha256:")
            else:
                payload = block.partition(b"\r\n\r\n")[2]
                size, digest = len(payload), hashlib.sha256(payload).hexdigest()
            capture, refers = (fields.get(f, "").strip("<>").removeprefix(CAPTURE) or None for f in ("warc-record-id", "warc-refers-to"))
            url = fields["warc-target-uri"]
            found.append((url_key(url), fields["warc-date"], capture or "", url, size, digest, kind, refers))
        return [(*row, name, place) for place, row in enumerate(sorted(found, key=lambda row: row[:3]))]

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in INDEX.split(", ")]
        for batch in batches:
            for name, archive in zip(batch["path"], batch["content"]):
                yield pd.DataFrame(captures(name, archive), columns=columns)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("path", "content").mapInPandas(index, INDEX)


class LoserTree:
    """Merges sorted lists: each inner node keeps the loser of its match, so the next row takes one path of matches."""

    def __init__(self, runs: list[list[tuple]]):
        self.runs, self.at = runs, [0] * len(runs)
        self.size = len(runs)
        self.losers = [-1] * max(1, self.size)
        for run in range(self.size):
            self._play(run, first=True)

    def _before(self, a: int, b: int) -> bool:
        """Whether run a's next row comes before run b's; used-up runs come last."""
        if self.at[a] == len(self.runs[a]):
            return False
        return self.at[b] == len(self.runs[b]) or self.runs[a][self.at[a]] <= self.runs[b][self.at[b]]

    def _play(self, run: int, first: bool = False) -> None:
        node = (run + self.size) // 2
        while node:
            if first and self.losers[node] < 0:
                self.losers[node] = run  # waits for its opponent
                return
            if self._before(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.size and self.at[best := self.losers[0]] < len(self.runs[best]):
            yield self.runs[best][self.at[best]]
            self.at[best] += 1
            self._play(best)


def merge_runs(runs: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and capture id, across and within partitions.

    Ranges are cut by the whole key, so the captures of one URL may lie in
    several of them and no partition depends on how often a URL was captured.
    """
    key, columns = ["url_key", "captured_at", "capture"], runs.columns

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_run = defaultdict(list)
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                by_run[row[8]].append((*row[:3], row[9], row[8], row))
        for rows in by_run.values():
            rows.sort()  # a shuffle may deliver the parts of a run in any order
        some = []
        for entry in LoserTree(list(by_run.values())):
            some.append(entry[5])
            if len(some) == 20_000:
                yield pd.DataFrame(some, columns=columns)
                some = []
        if some:
            yield pd.DataFrame(some, columns=columns)

    partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return runs.repartitionByRange(partitions, *key).mapInPandas(merge, runs.schema)


def capture_histories(spark: SparkSession, path: str) -> DataFrame:
    """The captures of all archives in a folder, in one global order (``INDEX`` columns)."""
    return merge_runs(written(index_archives(spark, path), "captures"))


def archived_pages(pages: DataFrame, path: str, id_col="page_id", url_col="url", payload_col="html") -> DataFrame:
    """Write pages to ``path`` as WARC files and return what the archives say of each.

    One row per page: page_id, payload_bytes, payload_digest, record_type,
    refers_to, url_key. NULL ids stay NULL and such pages are always
    responses, repeated rows give repeated rows, an empty table gives an empty
    result, other columns are ignored.
    """
    write_archives(pages, path, id_col=id_col, url_col=url_col, payload_col=payload_col)
    id_type = pages.schema[id_col].dataType
    return capture_histories(pages.sparkSession, path).select(
        F.when(F.col("capture") != "", F.col("capture")).cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(id_type).alias("refers_to"), "url_key")
