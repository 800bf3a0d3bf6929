"""Demand queries: skill and term counts, categories, pairs and profiles.

Skill-only queries tag only the skills family, so the scan reads just
posting_id, crawled_at, description and requirements and no salary work runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsignal.operators import demand, tagging
from jobsignal.operators import taxonomy as tax
from jobsignal.operators.history import latest_versions
from jobsignal.plans import inputs
from jobsignal.sinks.documents import json_documents
from jobsignal.plans.tags import EXTRACTED_CTE, TAGGED_POSTINGS_CTE
from jobsignal.sources import tables

# Reference SQL (DuckDB) for the demand queries; see TAGGED_POSTINGS_CTE.
_SKILL_HITS = TAGGED_POSTINGS_CTE + """,
sk AS (SELECT p.posting_id, p.crawled_at, h.rid, h.term AS skill FROM hits h JOIN p USING (rid)
       WHERE h.family = 'skills'),
counts AS (SELECT skill, count(*) AS postings FROM sk GROUP BY skill),
tax AS (SELECT DISTINCT skill, category FROM skill_categories),
labelled AS (SELECT c.skill, c.postings, t.category FROM counts c LEFT JOIN tax t USING (skill))
"""

EXPLODE_SKILLS_SQL = _SKILL_HITS + "SELECT posting_id, crawled_at, skill FROM sk"
SKILL_COUNTS_SQL = _SKILL_HITS + "SELECT skill, postings FROM counts"
LABEL_SKILLS_SQL = _SKILL_HITS + "SELECT skill, postings, category FROM labelled"
CATEGORISED_ONLY_SQL = _SKILL_HITS + "SELECT skill, postings, category FROM labelled WHERE category IS NOT NULL"
CATEGORY_COUNTS_SQL = _SKILL_HITS + """
SELECT category, CAST(sum(postings) AS BIGINT) AS mentions FROM labelled WHERE category IS NOT NULL GROUP BY category
"""
SKILL_RANKING_SQL = _SKILL_HITS + """
SELECT skill, postings, CAST(row_number() OVER (ORDER BY postings DESC, skill) AS INTEGER) AS rank FROM counts
"""
SKILL_RANK_IN_CATEGORY_SQL = _SKILL_HITS + """
SELECT category, skill, postings,
       CAST(rank() OVER (PARTITION BY category ORDER BY postings DESC) AS INTEGER) AS rank
FROM labelled WHERE category IS NOT NULL
"""
TAG_COUNTS_SQL = TAGGED_POSTINGS_CTE + """
SELECT family, term, count(*) AS postings FROM hits
WHERE family IN ('frameworks', 'languages', 'design_patterns') GROUP BY family, term
"""
TAG_COUNTS_ROLLUP_SQL = TAGGED_POSTINGS_CTE + """
SELECT family, term, count(*) AS mentions FROM hits GROUP BY ROLLUP (family, term)
"""
SKILL_COOCCURRENCE_SQL = _SKILL_HITS + """
SELECT a.skill AS skill_a, b.skill AS skill_b, count(*) AS postings
FROM sk a JOIN sk b ON a.rid = b.rid AND a.skill < b.skill GROUP BY a.skill, b.skill
"""
LANGUAGE_FRAMEWORK_PAIRS_SQL = TAGGED_POSTINGS_CTE + """
SELECT l.term AS language, f.term AS framework, count(*) AS postings
FROM hits l JOIN hits f ON l.rid = f.rid AND l.family = 'languages' AND f.family = 'frameworks'
GROUP BY l.term, f.term
"""
CURRENT_CATEGORY_COUNTS_SQL = _SKILL_HITS + """,
cur AS (SELECT rid FROM (SELECT rid, row_number() OVER (PARTITION BY posting_id ORDER BY crawled_at DESC) AS rn
                         FROM p) WHERE rn = 1)
SELECT t.category, count(*) AS mentions
FROM sk JOIN cur USING (rid) JOIN tax t USING (skill) GROUP BY t.category
"""
FAMILY_COVERAGE_SQL = EXTRACTED_CTE + """
SELECT field, covered, total, covered / total AS share FROM (
  SELECT unnest(['frameworks', 'languages', 'design_patterns', 'skills', 'salary_buckets']) AS field,
         unnest([count(*) FILTER (WHERE len(frameworks) > 0), count(*) FILTER (WHERE len(languages) > 0),
                 count(*) FILTER (WHERE len(design_patterns) > 0), count(*) FILTER (WHERE len(skills) > 0),
                 count(*) FILTER (WHERE len(salary_buckets) > 0)]) AS covered,
         count(*) AS total
  FROM ext)
"""
CATEGORY_SALARY_MATRIX_SQL = EXTRACTED_CTE + """,
rc AS (SELECT DISTINCT ext.rid, t.category FROM ext, unnest(ext.skills) AS u(skill)
       JOIN (SELECT DISTINCT skill, category FROM skill_categories) t ON t.skill = u.skill),
rb AS (SELECT ext.rid, u.bucket FROM ext, unnest(ext.salary_buckets) AS u(bucket))
SELECT rc.category, rb.bucket, count(*) AS postings FROM rc JOIN rb USING (rid) GROUP BY 1, 2
"""
SKILL_SALARY_PROFILE_SQL = EXTRACTED_CTE + """
SELECT u.skill, count(*) AS postings, avg(list_min(ext.salary_buckets)) AS avg_low,
       avg(list_max(ext.salary_buckets)) AS avg_high
FROM ext, unnest(ext.skills) AS u(skill) WHERE len(ext.salary_buckets) > 0 GROUP BY u.skill
"""
TERM_SALARY_PROFILE_SQL = EXTRACTED_CTE + """
SELECT h.family, h.term, count(*) AS postings, avg(list_min(ext.salary_buckets)) AS avg_low,
       avg(list_max(ext.salary_buckets)) AS avg_high
FROM ext JOIN hits h USING (rid)
WHERE len(ext.salary_buckets) > 0 AND h.family IN ('frameworks', 'languages') GROUP BY h.family, h.term
"""
CATEGORY_DOCUMENTS_SQL = _SKILL_HITS + """
SELECT category, CAST(json_object('category', category, 'mentions', CAST(sum(postings) AS BIGINT)) AS VARCHAR)
         AS document
FROM labelled WHERE category IS NOT NULL GROUP BY category
"""
SKILL_DOCUMENTS_SQL = _SKILL_HITS + """
SELECT skill, CAST(json_object('skill', skill, 'postings', postings) AS VARCHAR) AS document FROM counts
"""
TAXONOMY_VALIDATION_SQL = """
SELECT skill, count(*) AS copies, list(DISTINCT category ORDER BY category) AS categories,
       count(DISTINCT category) > 1 AS conflicting,
       skill IN (SELECT term FROM vocab_terms WHERE family = 'skills') AS reachable
FROM skill_categories GROUP BY skill
"""


def _skills(spark: SparkSession, data_dir: str, postings: DataFrame | None = None) -> DataFrame:
    postings = tables.postings(spark, data_dir) if postings is None else postings
    return tagging.tag_family(postings, inputs.vocabulary(spark, data_dir), "skills")


def explode_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.explode_skills(_skills(spark, data_dir))


def skill_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.skill_counts(explode_skills(spark, data_dir))


def label_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.label_skills(skill_counts(spark, data_dir), tables.skill_categories(spark, data_dir))


def categorised_only(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.categorised_only(label_skills(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories of IT knowledge are most in demand (posting-skill pairs)."""
    return demand.category_counts(categorised_only(spark, data_dir))


def skill_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.skill_ranking(skill_counts(spark, data_dir))


def tag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    mentions = tagging.term_mentions(tables.postings(spark, data_dir), inputs.vocabulary(spark, data_dir),
                                     families=["frameworks", "languages", "design_patterns"])
    return demand.tag_counts(mentions)


def tag_counts_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    mentions = tagging.term_mentions(tables.postings(spark, data_dir), inputs.vocabulary(spark, data_dir))
    return demand.tag_counts_rollup(mentions)


def skill_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.skill_rank_in_category(categorised_only(spark, data_dir))


def family_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.family_coverage(inputs.extracted(spark, data_dir, keep=()))


def skill_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.skill_cooccurrence(_skills(spark, data_dir))


def language_framework_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    postings = tables.postings(spark, data_dir)
    tagged = tagging.tag_families(postings, inputs.vocabulary(spark, data_dir),
                                  ["languages", "frameworks"], keep=[])
    return demand.language_framework_pairs(tagged)


def category_salary_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.category_salary_matrix(inputs.extracted(spark, data_dir, keep=()),
                                         tables.skill_categories(spark, data_dir))


def skill_salary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand.skill_salary_profile(inputs.extracted(spark, data_dir, keep=()))


def term_salary_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary profile of each framework and language: the skill profile for tech terms."""
    return demand.term_salary_profile(inputs.extracted(spark, data_dir, keep=()))


def category_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = category_counts(spark, data_dir)
    return json_documents(counts, ["category", "mentions"]).select("category", "document")


def skill_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = skill_counts(spark, data_dir)
    return json_documents(counts, ["skill", "postings"]).select("skill", "document")


def current_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category demand with each posting counted once, in its latest version."""
    current = latest_versions(_skills(spark, data_dir))
    counts = demand.skill_counts(demand.explode_skills(current))
    labelled = demand.label_skills(counts, tables.skill_categories(spark, data_dir))
    return demand.category_counts(demand.categorised_only(labelled))


def taxonomy_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    return tax.validate_taxonomy(tables.skill_categories(spark, data_dir), tables.vocab_terms(spark, data_dir))
