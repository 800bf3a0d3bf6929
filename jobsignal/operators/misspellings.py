"""Words in postings that are a vocabulary term with one typing error.

Postings are first reduced to their different words, with the number of
postings that hold each. A word and a term within one edit of each other
become equal when at most one letter is left out of each, so both are joined
on what remains, and only the few pairs found are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsignal.functions.text import nfc, tagging_text

LETTER = r"[\p{L}\p{Nd}]"


def word_postings(current: DataFrame) -> DataFrame:
    """(word, postings) over the descriptions and requirements of postings, lower-cased and in composed form."""
    text = current.select(nfc(tagging_text()).alias("text"))
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(f"{LETTER}+"), F.lit(0)))
    return text.select(F.explode_outer(words).alias("word")).where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("postings"))


def _with_one_left_out(word: str) -> Column:
    """The word, and the word without each of its letters."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substr(word, i + 1)))
    return F.array_distinct(F.concat(F.array(word), shorter))


def one_edit_apart(a: str, b: str) -> Column:
    """Whether a letter inserted, left out or replaced, or two neighbours swapped, turn one column into the other."""
    swapped = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: F.concat(
        F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substr(a, i + 2)) == F.col(b))
    return (F.levenshtein(a, b) == 1) | (F.col(a) != F.col(b)) & (F.length(a) == F.length(b)) & swapped


def misspelt_terms(current: DataFrame, vocab_terms: DataFrame, rare: float = 0.1, least_letters: int = 6) -> DataFrame:
    """(word, term, postings, term_postings) for each word that misspells a term.

    Terms are the literal ones of ``least_letters`` letters or more and
    nothing else. Words that are a term themselves, or hold the term, are not
    errors; nor are words in more than ``rare`` times as many postings as the
    term, which are words of their own.
    """
    terms = vocab_terms.where(~F.col("is_regex")).select(F.lower(F.trim(nfc("term"))).alias("term")).distinct() \
        .where(F.col("term").rlike(rf"^\p{{L}}{{{least_letters},}}$"))
    words = word_postings(current).where(F.length("word") >= least_letters - 1)
    held = terms.join(words.select(F.col("word").alias("term"), F.col("postings").alias("term_postings")), "term")
    unknown = words.join(terms.select(F.col("term").alias("word")), "word", "left_anti")
    pairs = unknown.select("word", "postings", F.explode(_with_one_left_out("word")).alias("rest")) \
        .join(held.select("term", "term_postings", F.explode(_with_one_left_out("term")).alias("rest")), "rest") \
        .where(F.col("postings") <= F.col("term_postings") * rare)
    return pairs.drop("rest").distinct().where(one_edit_apart("word", "term") & ~F.contains("word", "term")) \
        .select("word", "term", "postings", "term_postings")
