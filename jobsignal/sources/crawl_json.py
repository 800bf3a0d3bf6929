"""Crawled JSON posting files.

The crawler writes JSON files whose records use the site's own keys. They are
read under a fixed five-field schema, never inferred, with Spark's permissive
multi-line reader as the default: an array gives one row per element, a single
object one row, JSON Lines only the first record, and unreadable text one row
of NULLs. Values that are not strings keep their JSON text.

Two entry points share the schema: ``read_posting_files`` reads files from any
Spark-readable path; ``scan_json_content`` parses file contents already held
in a column (one row per file), as the crawl-file landing table stores them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The site's JSON keys and the column each becomes, in schema order.
JSON_FIELDS = (
    ("name", "company"),
    ("Mô tả công việc", "description"),
    ("Yêu cầu ứng viên", "requirements"),
    ("Quyền lợi", "benefits"),
    ("Cách thức ứng tuyển", "how_to_apply"),
)
POSTING_COLUMNS = tuple(col for _, col in JSON_FIELDS)

RECORD_SCHEMA = T.StructType([T.StructField(key, T.StringType(), True) for key, _ in JSON_FIELDS])


# Spark's parser rewrites fractions and exponents (1.50 becomes 1.5). In a text
# holding one, every number is quoted behind a mark before parsing, and the mark
# and the quotes are taken away after. The mark is a pair of private-use characters.
NUMBER_MARK = "\uf8ff\ue000"
REWRITTEN_NUMBER = r"[:\[,]\s*(?:-0|-?[0-9]+[.eE])"
NEXT_NUMBER = (r'(?s)\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
               r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-])")


def _numbers_marked(text: Column) -> Column:
    marked = F.regexp_replace(text, NEXT_NUMBER, f'$1"{NUMBER_MARK}$2"')
    return F.when(text.rlike(REWRITTEN_NUMBER), marked).otherwise(text)


def _numbers_restored(value: Column) -> Column:
    plain = F.regexp_replace(value, f'"{NUMBER_MARK}([^"]*)"|{NUMBER_MARK}', "$1")
    return F.when(value.contains(NUMBER_MARK), plain).otherwise(value)


def _renamed(record: Column) -> list[Column]:
    return [_numbers_restored(record.getField(key)).alias(col) for key, col in JSON_FIELDS]


def read_posting_files(spark: SparkSession, path, multi_line: bool = True,
                       mode: str = "PERMISSIVE") -> DataFrame:
    """Read JSON posting files at a path or glob; adds the source file_path."""
    raw = spark.read.schema(RECORD_SCHEMA).option("multiLine", multi_line).option("mode", mode).json(path)
    return raw.select(F.col("_metadata.file_path").alias("file_path"),
                      *[F.col(f"`{key}`").alias(col) for key, col in JSON_FIELDS])


def read_file_texts(spark: SparkSession, pattern: str) -> DataFrame:
    """(file_path, content) of the files at a path or glob, one row per file, for ``scan_json_content``."""
    return spark.read.text(pattern, wholetext=True).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content"))


def scan_json_content(files: DataFrame, content="content", keep=("file_path",),
                      multi_line: bool = True, mode: str = "PERMISSIVE") -> DataFrame:
    """Records of JSON file contents held one file per row.

    With ``multi_line`` each content is one JSON document as the multi-line
    reader sees it; a document that does not parse gives one row of NULLs in
    PERMISSIVE mode, no row in DROPMALFORMED mode, and fails in FAILFAST mode.
    Without it, each line is a record, as the JSON Lines reader sees it.
    """
    mode = mode.upper()
    if mode not in ("PERMISSIVE", "DROPMALFORMED", "FAILFAST"):
        raise ValueError(f"unknown parse mode {mode}")
    src = F.col(content)
    if not multi_line:
        lines = files.select(*keep, F.explode(F.split(src, r"\r?\n")).alias("_line"))
        lines = lines.where(F.regexp_replace("_line", r"\s+", "") != "")
        parsed = lines.select(*keep, F.from_json(_numbers_marked(F.col("_line")), RECORD_SCHEMA, {"mode": mode}).alias("_r"))
        if mode == "DROPMALFORMED":
            parsed = parsed.where(F.col("_r").isNotNull())
        return parsed.select(*keep, *_renamed(F.col("_r")))

    records_schema = T.ArrayType(RECORD_SCHEMA)
    parse_mode = "FAILFAST" if mode == "FAILFAST" else "PERMISSIVE"
    parsed = files.select(*keep, F.from_json(_numbers_marked(src), records_schema, {"mode": parse_mode}).alias("_rs"))
    if mode == "PERMISSIVE":
        null_record = F.array(F.struct(*[F.lit(None).cast("string").alias(k) for k, _ in JSON_FIELDS]))
        parsed = parsed.select(*keep, F.coalesce("_rs", null_record).alias("_rs"))
    # A plain explode would make Spark infer a size filter and parse every file twice.
    records = parsed.select(*keep, F.posexplode_outer("_rs").alias("_i", "_r")).where(F.col("_i").isNotNull())
    return records.select(*keep, *_renamed(F.col("_r")))
