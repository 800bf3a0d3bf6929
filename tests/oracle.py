"""Run a query and its reference SQL over the same tables and compare rows."""

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("postings", "vocab_terms", "skill_categories", "crawl_files")


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, decimal.Decimal):
        return ("f", round(float(v), 9))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_multiset(rows):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).fetchall()


def compare(spark_df, data_dir: str, sql: str):
    """(missing from Spark, extra in Spark) multisets; both empty when equal."""
    got = rows_multiset(spark_df.collect())
    want = rows_multiset(duckdb_rows(data_dir, sql))
    return want - got, got - want
