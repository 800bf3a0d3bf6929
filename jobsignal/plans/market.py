"""Queries on employers, pay and reach of skills, and the monthly market report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.functions import calendar as cal
from jobsignal.operators import history, market, openings, tagging
from jobsignal.plans import inputs
from jobsignal.plans.insight_job import folder_for
from jobsignal.plans.tags import EXTRACTED_CTE, tagged_cte
from jobsignal.session import checkpointed
from jobsignal.sinks.versions import save_mode
from jobsignal.sources import tables


def _latest_cte(keys: str) -> str:
    """CTEs cur (latest extracted version per ``keys``) and cats (row, skill, category)."""
    return EXTRACTED_CTE + f""",
dated AS (SELECT *, CAST(date_trunc('month', timezone('UTC', crawled_at)) AS DATE) AS month,
                 nullif(lower(trim(company, ' \t\n\r')), '') AS company_key FROM ext),
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY crawled_at DESC) AS rn FROM dated)
        WHERE rn = 1),
cats AS (SELECT DISTINCT c.rid, c.skill, t.category
         FROM (SELECT rid, unnest(skills) AS skill FROM cur) c JOIN skill_categories t USING (skill))
"""


# Reference SQL (DuckDB).
CATEGORY_EMPLOYER_CONCENTRATION_SQL = _latest_cte("posting_id") + """,
e AS (SELECT category, company_key, count(DISTINCT rid) AS n FROM cats JOIN cur USING (rid)
      WHERE company_key IS NOT NULL GROUP BY 1, 2)
SELECT category, sum(n) AS postings, count(*) AS employers, first(company_key ORDER BY n DESC, company_key) AS top_employer,
       max(n) / sum(n) AS top_share, sum(n * n) / (sum(n) * sum(n)) AS concentration
FROM e GROUP BY category
"""

CRAWL_VOLUME_ALERTS_SQL = """
WITH c AS (SELECT CAST(timezone('UTC', crawled_at) AS DATE) AS day, count(*) AS n
           FROM (SELECT DISTINCT posting_id, crawled_at FROM postings) GROUP BY 1),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM c),
f AS (SELECT day, coalesce(n, 0) AS records FROM days LEFT JOIN c USING (day))
SELECT a.day, a.records, median(b.records) AS usual, coalesce(a.records < median(b.records) / 2, false) AS low
FROM f a LEFT JOIN f b ON b.day BETWEEN a.day - 28 AND a.day - 1 GROUP BY 1, 2
"""

LATE_DATA_RESTATEMENT_SQL = tagged_cte("(SELECT DISTINCT * FROM postings)") + """,
s AS (SELECT CAST(date_trunc('month', timezone('UTC', p.crawled_at)) AS DATE) AS month, t.category,
             timezone('UTC', a.ingested_at) AS arrived
      FROM p JOIN hits h ON h.rid = p.rid AND h.family = 'skills'
      JOIN (SELECT DISTINCT skill, category FROM skill_categories) t ON t.skill = h.term
      JOIN (SELECT DISTINCT posting_id, crawled_at, ingested_at FROM postings) a USING (posting_id, crawled_at))
SELECT month, category, count(*) FILTER (WHERE arrived < month + INTERVAL 1 MONTH) AS closing_mentions,
       count(*) AS final_mentions, count(*) FILTER (WHERE arrived >= month + INTERVAL 1 MONTH) / count(*) AS missing_share
FROM s GROUP BY 1, 2
"""

OPEN_POSTINGS_SQL = _latest_cte("posting_id") + """,
crawls AS (SELECT DISTINCT posting_id, timezone('UTC', crawled_at) AS c FROM ext),
gaps AS (SELECT *, lag(c) OVER w AS before, lead(c) OVER w AS after FROM crawls WINDOW w AS (PARTITION BY posting_id ORDER BY c)),
changes AS (SELECT posting_id, c AS instant, 1 AS change FROM gaps WHERE before IS NULL OR c - before > INTERVAL 720 HOUR
            UNION ALL
            SELECT posting_id, c + INTERVAL 720 HOUR, -1 FROM gaps WHERE after IS NULL OR after - c > INTERVAL 720 HOUR),
by_category AS (SELECT category, instant, sum(change) AS change
                FROM changes JOIN (SELECT DISTINCT posting_id, category FROM cats JOIN cur USING (rid)) USING (posting_id) GROUP BY ALL),
months AS (SELECT category, unnest(generate_series(date_trunc('month', min(instant)), date_trunc('month', max(instant)), INTERVAL 1 MONTH)) AS instant, 0 AS change
           FROM by_category GROUP BY category),
open AS (SELECT category, instant, sum(change) OVER (PARTITION BY category ORDER BY instant) AS n FROM (FROM by_category UNION ALL FROM months))
SELECT CAST(date_trunc('month', instant) AS DATE) AS month, category, CAST(max(n) AS BIGINT) AS peak,
       timezone('UTC', first(instant ORDER BY n DESC, instant)) AS peak_at
FROM open GROUP BY 1, 2 HAVING max(n) > 0
"""

SALARY_BY_LANGUAGE_SQL = _latest_cte("posting_id") + """,
b AS (SELECT rid, language, unnest(salary_buckets) AS bucket
      FROM (SELECT rid, salary_buckets, unnest(languages) AS language FROM cur))
SELECT language, count(DISTINCT rid) AS postings, quantile_cont(bucket, 0.5) AS median_bucket,
       quantile_cont(bucket, 0.75) - quantile_cont(bucket, 0.25) AS spread
FROM b GROUP BY language
"""

SKILL_ADOPTION_SQL = _latest_cte("rid") + """,
adopted AS (SELECT company_key, skill, min(month) AS month FROM (SELECT company_key, month, unnest(skills) AS skill FROM dated)
      WHERE company_key IS NOT NULL GROUP BY 1, 2)
SELECT skill, month, count(*) AS new_employers, CAST(sum(count(*)) OVER (PARTITION BY skill ORDER BY month) AS BIGINT) AS total_employers
FROM adopted GROUP BY skill, month
"""

MARKET_REPORT_SQL = _latest_cte("posting_id, month") + """,
top AS (SELECT month, category, first(skill ORDER BY n DESC, skill) AS top_skill
        FROM (SELECT month, category, skill, count(*) AS n FROM cats JOIN cur USING (rid) GROUP BY 1, 2, 3) GROUP BY 1, 2),
report AS (SELECT month, category, count(*) AS postings, count(DISTINCT company_key) AS employers,
             median(list_min(salary_buckets)) AS median_low
      FROM (SELECT DISTINCT rid, category FROM cats) JOIN cur USING (rid) GROUP BY 1, 2)
SELECT month, category, postings, postings / (SELECT count(*) FROM cur WHERE cur.month = report.month) AS share, employers, median_low,
       top_skill, CAST(row_number() OVER (PARTITION BY month ORDER BY postings DESC, category) AS INTEGER) AS rank
FROM report JOIN top USING (month, category)
"""


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.latest_versions(inputs.extracted(spark, data_dir))


def _skills(spark: SparkSession, data_dir: str, keep) -> DataFrame:
    return tagging.tag_family(tables.postings(spark, data_dir), inputs.vocabulary(spark, data_dir), "skills", keep=keep)


def category_employer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the demand in each skill category hangs on a few employers."""
    current = history.latest_versions(_skills(spark, data_dir, ["posting_id", "crawled_at", "company"]))
    return market.category_employer_concentration(current, tables.skill_categories(spark, data_dir))


def crawl_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which the crawl brought far fewer postings than usual."""
    return market.crawl_volume_alerts(tables.postings(spark, data_dir, heavy=False))


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month's demand was not yet known when the month closed."""
    skills = _skills(spark, data_dir, ["posting_id", "crawled_at", "ingested_at"]).distinct()
    return market.late_data_restatement(skills, tables.skill_categories(spark, data_dir))


def salary_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and spread of pay for each programming language."""
    return market.salary_by_language(_current(spark, data_dir))


def skill_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each skill spreads from employer to employer."""
    return market.skill_adoption(_skills(spark, data_dir, ["crawled_at", "company"]))


def skill_pay_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """What naming each skill adds to a posting's pay."""
    return market.skill_pay_premium(_current(spark, data_dir))


def market_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly labour-market report as a table, replacing an earlier one, and return it.

    A posting counts in every month it was crawled in, by its latest version
    of that month.
    """
    dated = inputs.extracted(spark, data_dir).withColumn("month", cal.month_start("crawled_at"))
    latest = dated.groupBy("posting_id", "month").agg(
        F.max_by(F.struct("company", "skills", "salary_buckets"), "crawled_at").alias("last")).select("month", "last.*")
    report = market.market_report(checkpointed(latest), tables.skill_categories(spark, data_dir))
    path = folder_for(spark, "market_report_job", data_dir)
    report.write.mode(save_mode(spark, path)).parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def open_postings_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most postings open at one time, per skill category and month."""
    tagged = tagging.tag_family(tables.postings(spark, data_dir), inputs.vocabulary(spark, data_dir), "skills")
    return openings.open_postings_over_time(tagged, tables.skill_categories(spark, data_dir), open_hours=720)
