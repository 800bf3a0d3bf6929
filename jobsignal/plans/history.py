"""Queries over posting versions, copies, arrival times and crawl time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsignal.operators import companies as comp
from jobsignal.operators import history, tagging, trends
from jobsignal.operators import salary as sal
from jobsignal.plans import inputs
from jobsignal.plans.salaries import salary_cte
from jobsignal.plans.tags import TAGGED_POSTINGS_CTE, tagged_cte
from jobsignal.sources import tables

_KEY = ["posting_id", "crawled_at"]

# Reference SQL (DuckDB) for the history and trend queries.
_DISTINCT_SKILLS = tagged_cte("(SELECT DISTINCT * FROM postings)") + """,
ds AS (SELECT p.rid, CAST(timezone('UTC', p.crawled_at) AS DATE) AS d, h.term AS skill
       FROM p LEFT JOIN hits h ON h.rid = p.rid AND h.family = 'skills')
"""

DISTINCT_POSTINGS_SQL = "SELECT DISTINCT * FROM postings"

POSTING_LIFETIMES_SQL = """
SELECT posting_id, min(crawled_at) AS first_crawled_at, max(crawled_at) AS last_crawled_at,
       count(DISTINCT crawled_at) AS versions, count(*) AS loaded_rows,
       CAST(floor((epoch_us(max(crawled_at)) - epoch_us(min(crawled_at))) / 86400000000) AS INTEGER) AS days_listed
FROM postings GROUP BY posting_id
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS day, count(*) AS arrived,
       CAST(sum(CASE WHEN (epoch_us(ingested_at) - epoch_us(crawled_at)) / 3600000000.0 > 48 THEN 1 ELSE 0 END)
            AS BIGINT) AS late,
       max((epoch_us(ingested_at) - epoch_us(crawled_at)) / 3600000000.0) AS max_delay_hours
FROM postings GROUP BY 1
"""

DAILY_SKILL_COUNTS_SQL = _DISTINCT_SKILLS + """
SELECT d AS day, skill, count(*) AS postings FROM ds WHERE skill IS NOT NULL GROUP BY d, skill
"""

WEEKLY_CATEGORY_TREND_SQL = _DISTINCT_SKILLS + """
SELECT CAST(date_trunc('week', d) AS DATE) AS week, t.category, count(*) AS mentions
FROM ds JOIN (SELECT DISTINCT skill, category FROM skill_categories) t USING (skill)
GROUP BY 1, 2
"""

SKILL_MONTH_OVER_MONTH_SQL = _DISTINCT_SKILLS + """,
m AS (SELECT skill, CAST(date_trunc('month', d) AS DATE) AS month, count(*) AS postings
      FROM ds WHERE skill IS NOT NULL GROUP BY 1, 2)
SELECT a.skill, a.month, a.postings, coalesce(b.postings, 0) AS prev_postings,
       a.postings - coalesce(b.postings, 0) AS change
FROM m a LEFT JOIN m b ON a.skill = b.skill AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

ROLLING_SKILL_SHARE_SQL = _DISTINCT_SKILLS + """,
days AS (SELECT DISTINCT d FROM ds),
rows_per_day AS (SELECT d, count(DISTINCT rid) AS n FROM ds GROUP BY d),
tot AS (SELECT D.d, sum(r.n) AS total FROM days D JOIN rows_per_day r ON r.d BETWEEN D.d - 6 AND D.d GROUP BY D.d),
sk AS (SELECT D.d, ds.skill, count(*) AS postings FROM days D JOIN ds ON ds.d BETWEEN D.d - 6 AND D.d
       WHERE ds.skill IS NOT NULL GROUP BY D.d, ds.skill)
SELECT sk.d AS day, sk.skill, sk.postings, CAST(tot.total AS BIGINT) AS total,
       sk.postings / tot.total AS share
FROM sk JOIN tot USING (d)
"""

COMPANY_POSTING_COUNTS_SQL = """
WITH k AS (SELECT lower(trim(company, ' \t\n\r')) AS company_key, posting_id FROM postings),
c AS (SELECT company_key, count(DISTINCT posting_id) AS postings FROM k
      WHERE company_key IS NOT NULL AND company_key <> '' GROUP BY company_key)
SELECT CAST(row_number() OVER (ORDER BY postings DESC, company_key) AS INTEGER) AS rank, company_key, postings
FROM c ORDER BY postings DESC, company_key LIMIT 20
"""

_DISTINCT_BUCKETS = salary_cte("(SELECT DISTINCT * FROM postings)") + """,
rb AS (SELECT p.rid, p.posting_id, p.crawled_at, p.company,
              CAST(coalesce(pb.bl, []::BIGINT[]) AS INTEGER[]) AS buckets FROM p LEFT JOIN pb USING (rid))
"""

MONTHLY_SALARY_DISTRIBUTION_SQL = _DISTINCT_BUCKETS + """
SELECT CAST(date_trunc('month', timezone('UTC', rb.crawled_at)) AS DATE) AS month, CAST(u.bucket AS INTEGER) AS bucket,
       count(*) AS postings
FROM rb, unnest(rb.buckets) AS u(bucket) GROUP BY 1, 2
"""

POSTING_SALARY_CHANGES_SQL = _DISTINCT_BUCKETS + """
SELECT posting_id, from_crawled_at, to_crawled_at, old_buckets, new_buckets FROM (
  SELECT posting_id, crawled_at AS to_crawled_at, buckets AS new_buckets,
         lag(crawled_at) OVER (PARTITION BY posting_id ORDER BY crawled_at) AS from_crawled_at,
         lag(buckets) OVER (PARTITION BY posting_id ORDER BY crawled_at) AS old_buckets
  FROM rb)
WHERE from_crawled_at IS NOT NULL AND old_buckets <> new_buckets
"""

COMPANY_SALARY_SUMMARY_SQL = _DISTINCT_BUCKETS + """,
cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY crawled_at DESC) AS rn FROM rb)
        WHERE rn = 1),
k AS (SELECT lower(trim(company, ' \t\n\r')) AS company_key, buckets FROM cur)
SELECT company_key, count(*) AS postings, count(*) FILTER (WHERE len(buckets) > 0) AS with_salary,
       CAST(min(list_min(buckets)) FILTER (WHERE len(buckets) > 0) AS INTEGER) AS min_bucket,
       CAST(max(list_max(buckets)) FILTER (WHERE len(buckets) > 0) AS INTEGER) AS max_bucket
FROM k WHERE company_key IS NOT NULL AND company_key <> '' GROUP BY company_key
"""

EMPLOYER_MONTHLY_POSTINGS_SQL = """
WITH k AS (SELECT lower(trim(company, ' \t\n\r')) AS company_key,
                  CAST(date_trunc('month', timezone('UTC', crawled_at)) AS DATE) AS month, posting_id
           FROM postings),
m AS (SELECT company_key, month, count(DISTINCT posting_id) AS postings FROM k
      WHERE company_key IS NOT NULL AND company_key <> '' GROUP BY 1, 2)
SELECT a.company_key, a.month, a.postings, coalesce(b.postings, 0) AS prev_postings,
       a.postings - coalesce(b.postings, 0) AS change
FROM m a LEFT JOIN m b ON a.company_key = b.company_key AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

COMPANY_SKILL_PROFILE_SQL = TAGGED_POSTINGS_CTE + """,
cur AS (SELECT rid, lower(trim(company, ' \t\n\r')) AS company_key FROM (
          SELECT rid, company, row_number() OVER (PARTITION BY posting_id ORDER BY crawled_at DESC) AS rn FROM p)
        WHERE rn = 1),
c AS (SELECT cur.company_key, h.term AS skill, count(*) AS postings FROM cur JOIN hits h
      ON h.rid = cur.rid AND h.family = 'skills'
      WHERE cur.company_key IS NOT NULL AND cur.company_key <> '' GROUP BY 1, 2)
SELECT company_key, rank, skill, postings FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY company_key ORDER BY postings DESC, skill) AS INTEGER) AS rank
  FROM c) WHERE rank <= 3
"""


def _distinct_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills of each distinct (posting_id, crawled_at) row.

    Copies are equal in every column, so their tags are equal too: tagging
    first and de-duplicating the narrow (key, skills) rows gives the same rows
    as de-duplicating whole postings, while the shuffle carries a short array
    instead of the texts.
    """
    tagged = tagging.tag_family(tables.postings(spark, data_dir), inputs.vocabulary(spark, data_dir), "skills")
    return tagged.distinct()


def _distinct_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sal.salary_buckets(tables.postings(spark, data_dir)).distinct()


def _current_skills(spark: SparkSession, data_dir: str, keep=("company",)) -> DataFrame:
    """Latest version per posting_id with its skills, tagged before the shuffle."""
    tagged = tagging.tag_family(tables.postings(spark, data_dir), inputs.vocabulary(spark, data_dir),
                                "skills", keep=[*_KEY, *keep])
    return history.latest_versions(tagged)


def distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.distinct_postings(spark, data_dir)


def posting_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.posting_lifetimes(tables.postings(spark, data_dir, heavy=False))


def posting_salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive versions whose buckets differ.

    Exact copies carry equal buckets, so they never form a change and need no
    separate de-duplication pass: one shuffle by posting_id does it all.
    """
    return history.salary_changes(sal.salary_buckets(tables.postings(spark, data_dir)))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.late_arrivals(tables.postings(spark, data_dir, heavy=False))


def daily_skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.daily_skill_counts(_distinct_skills(spark, data_dir))


def weekly_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.weekly_category_trend(_distinct_skills(spark, data_dir), tables.skill_categories(spark, data_dir))


def monthly_salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.monthly_salary_distribution(_distinct_buckets(spark, data_dir))


def skill_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.skill_month_over_month(_distinct_skills(spark, data_dir))


def rolling_skill_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.rolling_skill_share(_distinct_skills(spark, data_dir))


def approx_distinct_postings_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.approx_distinct_postings_per_day(tables.postings(spark, data_dir, heavy=False))


def company_posting_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return comp.company_posting_counts(tables.postings(spark, data_dir, heavy=False))


def company_skill_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return comp.company_skill_profile(_current_skills(spark, data_dir))


def company_salary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    buckets = sal.salary_buckets(tables.postings(spark, data_dir), keep=[*_KEY, "company"])
    return comp.company_salary_summary(history.latest_versions(buckets))


def employer_monthly_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return comp.employer_monthly_postings(tables.postings(spark, data_dir, heavy=False))


def approx_distinct_companies_per_skill(spark: SparkSession, data_dir: str) -> DataFrame:
    skills = tagging.tag_family(tables.postings(spark, data_dir), inputs.vocabulary(spark, data_dir),
                                "skills", keep=["company"])
    return comp.approx_distinct_companies_per_skill(skills)


def current_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each posting with its tags, buckets and version count.

    Extraction is narrow and runs before the shuffle, so the window by
    posting_id moves short arrays rather than the posting texts.
    """
    extracted = inputs.extracted(spark, data_dir)
    return history.latest_versions(extracted, with_versions=True)
