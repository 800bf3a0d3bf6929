"""Salary queries: normalised text, mentions, amounts, intervals and buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsignal.operators import demand
from jobsignal.operators import salary as sal
from jobsignal.functions.salary import SALARY_PATTERNS
from jobsignal.sources import tables

# Reference SQL (DuckDB) for the salary queries. DuckDB has no NFKC; NFC plus
# mapping full-width digits to ASCII gives the same text for the salary forms
# the landing data holds. '//' is integer division.


def _dong_sql(x: str) -> str:
    digits = (f"regexp_replace(regexp_replace(trim({x}), 'triệu|Triệu|TRIỆU|m|M', '000000', 'g'), "
              "'[., ]', '', 'g')")
    return f"(CASE WHEN regexp_full_match({digits}, '[0-9]+') THEN TRY_CAST({digits} AS BIGINT) // 1000000 END)"


def _start_sql(x: str) -> str:
    digits = f"trim(regexp_replace({x}, '[.,]', '', 'g'))"
    return f"(CASE WHEN regexp_full_match({digits}, '[0-9]+') THEN TRY_CAST({digits} AS BIGINT) END)"


_EXTRACTS = "\n  UNION ALL ".join(
    f"SELECT rid, {num} AS pattern, regexp_extract_all(b, '{regex}', {group}, 'i') AS arr FROM p"
    for num, group, regex in SALARY_PATTERNS)

# Normalised benefits as DuckDB can state them: NFC, full-width digits to ASCII.
BENEFITS_SQL = "translate(nfc_normalize(coalesce(benefits, '')), '０１２３４５６７８９', '0123456789')"

# The salary CTEs after a CTE p(rid, b, ...): mentions m, intervals iv,
# buckets bk and each row's sorted distinct buckets pb.
SALARY_CHAIN = f"""
raw AS (
  {_EXTRACTS}
),
m AS (SELECT rid, pattern, CAST(unnest(range(len(arr))) AS INTEGER) AS seq, unnest(arr) AS mention FROM raw),
u AS (
  SELECT *, CASE WHEN contains(mention, '$') THEN
                   (CASE WHEN starts_with(mention, '$') THEN mention[2:] ELSE mention[1:length(mention) - 1] END)
                 WHEN contains(mention, 'USD') THEN replace(mention, 'USD', '')
                 WHEN contains(mention, 'usd') THEN replace(mention, 'usd', '') END AS us
  FROM m
),
a AS (
  SELECT *, CASE WHEN regexp_full_match(trim(replace(us, '.', '')), '[0-9]+')
                 THEN TRY_CAST(trim(replace(us, '.', '')) AS BIGINT) END AS usd,
         string_split(trim(trim(mention), '-'), '-') AS parts
  FROM u
),
r AS (
  SELECT *, CAST((CAST(usd AS HUGEINT) * 23000) // 1000000 AS BIGINT) AS usd_m, len(parts) = 1 AS one,
         {_dong_sql('parts[1]')} AS point, {_start_sql('parts[1]')} AS st,
         CASE WHEN len(parts) >= 2 THEN {_dong_sql('parts[2]')} END AS en
  FROM a
),
iv AS (
  SELECT rid, pattern, seq, mention, usd, usd_m,
         CASE WHEN usd IS NOT NULL THEN 'usd' WHEN one AND point IS NOT NULL THEN 'vnd_point'
              WHEN NOT one AND st IS NOT NULL AND en IS NOT NULL THEN 'vnd_range' ELSE 'unparsed' END AS kind,
         CASE WHEN usd IS NOT NULL THEN usd_m WHEN one THEN point WHEN st IS NOT NULL AND en IS NOT NULL THEN st END
           AS low,
         CASE WHEN usd IS NOT NULL THEN usd_m WHEN one THEN point WHEN st IS NOT NULL AND en IS NOT NULL THEN en END
           AS high,
         {_dong_sql('mention')} AS dong
  FROM r
),
bk AS (
  SELECT *, CASE WHEN kind IN ('usd', 'vnd_point') THEN [least(low // 5, 20) * 5]
                 WHEN kind = 'vnd_range' AND (low // 5) * 5 <= least(high // 5, 20) * 5
                   THEN range((low // 5) * 5, least(high // 5, 20) * 5 + 1, 5)
                 ELSE []::BIGINT[] END AS buckets
  FROM iv
),
pb AS (
  SELECT rid, list(DISTINCT b ORDER BY b) AS bl FROM (SELECT rid, unnest(buckets) AS b FROM bk) GROUP BY rid
)
"""

def salary_cte(source: str = "postings") -> str:
    """CTE p (numbered rows of ``source`` with normalised benefits b) and the salary chain."""
    return f"""
WITH p AS (
  SELECT row_number() OVER () AS rid, posting_id, crawled_at, company, {BENEFITS_SQL} AS b FROM {source}
),""" + SALARY_CHAIN


SALARY_CTE = salary_cte()

SALARY_MENTIONS_SQL = SALARY_CTE + """
SELECT p.posting_id, p.crawled_at, m.pattern, m.seq, m.mention FROM m JOIN p USING (rid)
"""
SALARY_USD_AMOUNTS_SQL = SALARY_CTE + """
SELECT p.posting_id, p.crawled_at, iv.pattern, iv.seq, iv.mention, iv.usd, iv.usd_m AS vnd_millions
FROM iv JOIN p USING (rid) WHERE iv.usd IS NOT NULL
"""
SALARY_VND_AMOUNTS_SQL = SALARY_CTE + """
SELECT p.posting_id, p.crawled_at, iv.pattern, iv.seq, iv.mention, iv.dong AS vnd_millions
FROM iv JOIN p USING (rid) WHERE iv.usd IS NULL
"""
SALARY_INTERVALS_SQL = SALARY_CTE + """
SELECT p.posting_id, p.crawled_at, iv.pattern, iv.seq, iv.mention, iv.kind, iv.low, iv.high
FROM iv JOIN p USING (rid)
"""
SALARY_POINT_BUCKETS_SQL = SALARY_CTE + """
SELECT p.posting_id, p.crawled_at, bk.pattern, bk.seq, bk.mention, bk.low AS amount,
       CAST(least(bk.low // 5, 20) * 5 AS INTEGER) AS bucket
FROM bk JOIN p USING (rid) WHERE bk.kind IN ('usd', 'vnd_point')
"""
SALARY_RANGE_BUCKETS_SQL = SALARY_CTE + """
SELECT p.posting_id, p.crawled_at, bk.pattern, bk.seq, bk.mention, bk.low, bk.high,
       CAST(bk.buckets AS INTEGER[]) AS buckets
FROM bk JOIN p USING (rid) WHERE bk.kind = 'vnd_range'
"""
SALARY_BUCKETS_SQL = SALARY_CTE + """
SELECT p.posting_id, p.crawled_at, CAST(coalesce(pb.bl, []::BIGINT[]) AS INTEGER[]) AS salary_buckets
FROM p LEFT JOIN pb USING (rid)
"""
SALARY_DISTRIBUTION_SQL = SALARY_CTE + """
SELECT CAST(b AS INTEGER) AS bucket, count(*) AS postings FROM (SELECT unnest(bl) AS b FROM pb) GROUP BY b
"""
SALARY_KIND_COUNTS_SQL = SALARY_CTE + """
SELECT pattern, kind, count(*) AS mentions FROM iv GROUP BY pattern, kind
"""
UNPARSED_SALARY_MENTIONS_SQL = SALARY_CTE + """
SELECT iv.mention, count(*) AS occurrences, count(DISTINCT (p.posting_id, p.crawled_at)) AS postings,
       list(DISTINCT iv.pattern ORDER BY iv.pattern) AS patterns
FROM iv JOIN p USING (rid) WHERE iv.kind = 'unparsed' GROUP BY iv.mention
"""


def _mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sal.salary_mentions(tables.postings(spark, data_dir))


def _intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sal.salary_intervals(_mentions(spark, data_dir))


def normalise_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return sal.normalise_text(tables.postings(spark, data_dir))


def salary_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mentions(spark, data_dir)


def salary_usd_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sal.salary_usd_amounts(_mentions(spark, data_dir))


def salary_vnd_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sal.salary_vnd_amounts(_mentions(spark, data_dir))


def salary_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _intervals(spark, data_dir)


def salary_point_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sal.salary_point_buckets(_intervals(spark, data_dir))


def salary_range_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sal.salary_range_buckets(_intervals(spark, data_dir))


def salary_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sal.salary_buckets(tables.postings(spark, data_dir))


def unparsed_salary_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sal.unparsed_salary_mentions(_intervals(spark, data_dir))


def salary_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sal.salary_kind_counts(_intervals(spark, data_dir))


def salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.salary_distribution(salary_buckets(spark, data_dir))
