"""Vocabulary tagging: which terms of each family a posting mentions.

The text is description, one space, requirements, lower-cased. A literal term
matches when its lower-cased form occurs anywhere in the text; a regex term
when it finds a match, ignoring case. Terms match independently, so 'Java'
inside 'JavaScript' counts. The result lists each matching term once, as
written and in vocabulary order; no match gives [].

Each family becomes one ``array_compact(array(when(hit, term), ...))``
expression: one substring search per term over a text that is lower-cased
once per row, all inside whole-stage code generation. A single alternation
regex would lose overlapping terms, and a lambda over a term array would
re-evaluate the text per term.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsignal.functions.salary import REGEX_FLAGS
from jobsignal.functions.text import raw_tagging_text, tagging_text
from jobsignal.operators.history import latest_versions
from jobsignal.operators.rows import inline_elements, where_computed
from jobsignal.operators.vocabulary import Term, Vocabulary

TEXT_COLUMN = "_tag_text"


def term_hit(text: Column, term: Term) -> Column:
    if term.is_regex:
        return text.rlike("(?s)" + REGEX_FLAGS + term.term)  # "." matches line breaks too
    return text.contains(F.lower(F.lit(term.term)))


def family_tags(text: Column, terms) -> Column:
    """array<string> of the terms the (lower-cased) text mentions, in order."""
    if not terms:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(term_hit(text, t), F.lit(t.term)) for t in terms]))


def with_tagging_text(df: DataFrame, description="description", requirements="requirements") -> DataFrame:
    return df.withColumn(TEXT_COLUMN, tagging_text(description, requirements))


def tag_families(df: DataFrame, vocab: Vocabulary, families, keep=None,
                 description="description", requirements="requirements") -> DataFrame:
    """Add one tag array per family, named after it.

    ``keep`` lists the columns carried through (default: all input columns).
    The text is materialised in its own projection first so that it is built
    and lower-cased once per row, not once per term.
    """
    keep = list(df.columns) if keep is None else list(keep)
    staged = with_tagging_text(df.select(*dict.fromkeys(keep + [description, requirements])),
                               description, requirements)
    text = F.col(TEXT_COLUMN)
    return staged.select(*keep, *[family_tags(text, vocab.family(f)).alias(f) for f in families])


def tag_family(df: DataFrame, vocab: Vocabulary, family: str, keep=("posting_id", "crawled_at")) -> DataFrame:
    """posting_id, crawled_at and the tag array of one family, one row per input row."""
    return tag_families(df, vocab, [family], keep=list(keep))


def term_mentions(df: DataFrame, vocab: Vocabulary, families=None,
                  keep=("posting_id", "crawled_at")) -> DataFrame:
    """One row per input row, family and matching term.

    Built from the tag arrays with one generator, so the rows of a family are
    exactly the elements of its tag array.
    """
    families = list(families or vocab.families)
    tagged = tag_families(df, vocab, families, keep=list(keep))
    def labelled(family):
        return lambda t: F.struct(F.lit(family).alias("family"), t.alias("term"))

    pairs = F.concat(*[F.transform(F.col(f), labelled(f)) for f in families])
    return inline_elements(tagged, pairs, "term", keep=keep)


def untagged(df: DataFrame, vocab: Vocabulary) -> DataFrame:
    """Rows whose text matches no term of any family, with the text length."""
    families = list(vocab.families)
    tagged = tag_families(df, vocab, families, keep=["posting_id", "crawled_at", "description", "requirements"])
    empty = F.lit(True)
    for f in families:
        empty = empty & (F.size(f) == 0)
    return (
        where_computed(tagged, empty)
        .select("posting_id", "crawled_at",
                F.length(raw_tagging_text()).cast("int").alias("text_length"))
        .dropDuplicates(["posting_id", "crawled_at"])
    )


def whole_word_pattern(term: Term) -> str:
    """A pattern for occurrences of a term that aren't a piece of a longer word.

    No letter, mark or digit stands right before the first or right after the
    last character of the occurrence that isn't white space.
    """
    body = f"(?:{REGEX_FLAGS}{term.term})" if term.is_regex else re.escape(term.term.lower())
    word, space = r"[\p{L}\p{M}\p{Nd}]", r"\p{IsWhite_Space}"
    return f"(?s)(?:(?<!{word})|(?={space})){body}(?:(?!{word})|(?<={space}))"


def term_hit_audit(df: DataFrame, vocab_terms: DataFrame) -> DataFrame:
    """Per vocabulary row: current postings with a hit, those with a whole-word hit, and the share without one.

    Hits are found before the latest version of each posting is picked, so
    only short arrays are shuffled.
    """
    vocab = Vocabulary.from_dataframe(vocab_terms)
    terms = {(t.term, t.is_regex): t for family in vocab.families for t in vocab.family(family)}
    staged = with_tagging_text(df).select("posting_id", "crawled_at", TEXT_COLUMN)
    text = F.col(TEXT_COLUMN)
    hits = [F.when(term_hit(text, t), F.struct(F.lit(t.term).alias("term"), F.lit(t.is_regex).alias("is_regex"),
                                               text.rlike(whole_word_pattern(t)).alias("whole"))) for t in terms.values()]
    none = F.array().cast("array<struct<term:string,is_regex:boolean,whole:boolean>>")
    found = staged.select("posting_id", "crawled_at", (F.array_compact(F.array(*hits)) if hits else none).alias("hits"))
    counts = (inline_elements(latest_versions(found), "hits", "term").groupBy("term", "is_regex")
              .agg(F.count(F.lit(1)).alias("postings"), F.count_if("whole").alias("whole_word")))
    return (vocab_terms.join(counts, ["term", "is_regex"], "left").na.fill(0, ["postings", "whole_word"])
            .select("family", "ord", "term", "postings", "whole_word",
                    F.when(F.col("postings") > 0, (F.col("postings") - F.col("whole_word")) / F.col("postings")).alias("embedded_share")))
