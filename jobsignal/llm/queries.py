"""The training-text operators over the given tables, with production settings.

Each function takes (spark, data_dir), applies one operator to its whole
table and returns its full result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsignal.llm import exact_dedup, html_text, mixing, packing, personal_data, phrases, quality, simhash, token_counts, warc
from jobsignal.llm.common import read_source
from jobsignal.session import job_folder


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each text."""
    return exact_dedup.exact_duplicates(read_source(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every crawled page."""
    return html_text.page_texts(read_source(spark, data_dir, "pages"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1,024."""
    return packing.pack_documents(read_source(spark, data_dir, "documents"), capacity=1024, end_id=2)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are at most 3 bits apart."""
    return simhash.near_duplicates(read_source(spark, data_dir, "documents"), words=3, max_bits=3)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_source(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document, whole, with its place in a mix that weighs sources by the square root of their size."""
    return mixing.mix_sources(read_source(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document."""
    return quality.score_documents(read_source(spark, data_dir, "documents"), read_source(spark, data_dir, "labels"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What web archives written from all pages say of each."""
    return warc.archived_pages(read_source(spark, data_dir, "pages"), job_folder(spark, "text/archives", fresh=True))


COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT row_number() OVER () AS piece, lang, piece AS text
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
), words AS (
    SELECT lang, list_filter(regexp_split_to_array(text, '[\x20\x09]+'), lambda w: w <> '') AS w FROM pieces
), phrases AS (
    SELECT lang, k AS words, array_to_string(w[i : i + k - 1], ' ') AS phrase, count(*) AS n
    FROM (SELECT lang, w, k, unnest(range(1, len(w) - k + 2)) AS i FROM words, (VALUES (1), (2), (3)) AS sizes(k))
    GROUP BY ALL
), candidates AS (
    SELECT lang, words, phrase, n AS a, string_split(phrase, ' ') AS w FROM phrases WHERE words > 1 AND n >= 10
), cuts AS (
    SELECT lang, phrase, a, k, array_to_string(w[1 : k], ' ') AS first_part, array_to_string(w[k + 1 : ], ' ') AS second_part
    FROM (SELECT *, unnest(range(1, words)) AS k FROM candidates)
), scored AS (
    SELECT c.lang, c.phrase, a, l.n AS l, r.n AS r, (1000000::HUGEINT * a * a) // (l.n::HUGEINT * r.n) AS score,
           row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY (1000000::HUGEINT * a * a) // (l.n::HUGEINT * r.n), k) AS place
    FROM cuts c
    JOIN phrases l ON l.lang = c.lang AND l.phrase = c.first_part
    JOIN phrases r ON r.lang = c.lang AND r.phrase = c.second_part
), contained AS (
    SELECT lang, array_to_string(w[i : i + 1], ' ') AS phrase, max(a) AS longer
    FROM (SELECT lang, w, a, unnest([1, 2]) AS i FROM candidates WHERE words = 3)
    GROUP BY ALL
), totals AS (
    SELECT lang, sum(n)::BIGINT AS n FROM phrases WHERE words = 1 GROUP BY lang
)
SELECT s.lang, row_number() OVER (PARTITION BY s.lang ORDER BY score DESC, a DESC, encode(s.phrase)) AS rank,
       s.phrase, a, l, r, t.n, score::BIGINT AS score
FROM scored s
JOIN totals t ON t.lang = s.lang
LEFT JOIN contained c ON c.lang = s.lang AND c.phrase = s.phrase
WHERE place = 1 AND (longer IS NULL OR 100 * longer < 50 * a)
QUALIFY rank <= 2000
"""


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most telling phrases of each language."""
    return phrases.collocations(read_source(spark, data_dir, "documents"), longest=3, least=10, top=2000)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document, and whether they exceed 2,048."""
    return token_counts.count_tokens(read_source(spark, data_dir, "documents"), limit=2048)
