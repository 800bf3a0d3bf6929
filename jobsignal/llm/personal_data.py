"""Personal data in texts: fixed patterns plus bootstrapped contexts.

Four kinds are found by form: e-mail addresses, IP addresses, card numbers
that pass their checksum, and international phone numbers. These matches are
the seeds of a bootstrap. The last word in front of a match and the last two
each form a lexical pattern; identifier-like strings that no form covers are
further instances of the patterns they follow. Spark scores the graph of patterns and instances:
a pattern is as trustworthy as its instances, an instance as its patterns.
Patterns that end with a high confidence then mark the unseen identifiers
that follow them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.common import column, text_or_empty, written

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")  # a match can only start where a run of digits does
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Identifier-like: groups of digits with blanks between them, or a word that holds a digit or a mark that ordinary
# words lack. Both take all they can reach and never fail after that, so the time grows with the text alone.
_IDENTIFIER = re.compile(r"(?<!\S)(?:[+(]?[0-9]++\)?(?:[ -][0-9]++)++\S*+|\S*[0-9@_\[({]\S*+)")
_TRAILING = ".,;:!?)'\""
LEAST_CHARS = 6
NAMED_CHARS = 64  # longer contexts and instances go by their digest

ROUNDS = 3
CONFIDENT = 0.7
LEAST_SEEDS = 5  # different seeds a pattern needs


def luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of a local part, ``@`` and a dotted domain, found from the ``@`` so that long words cost nothing."""
    last = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < domain.start():
            last = domain.end()
            yield start, last


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind, then start; ends are exclusive."""
    spans = [("email", *span) for span in emails(text)] if "@" in text else []
    spans += [("ip", m.start(), m.end()) for m in _IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            spans.append(("card", m.start(), m.end()))
    if "+" in text:
        spans += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _name(text: str) -> str:
    return text if len(text) <= NAMED_CHARS else hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()


def contexts(text: str, start: int) -> list[str]:
    """The last word in front of a place and the last two, lower-case and with digits as 0; fewer at the start of a text."""
    found, words = [], ""
    for _ in range(2):
        while start and text[start - 1].isspace():
            start -= 1
        end = start
        while start and not text[start - 1].isspace():
            start -= 1
        if start < end:
            words = f"{text[start:end]} {words}".strip()
            found.append(_name(re.sub("[0-9]+", "0", words.lower())))
    return found


def unseen(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Identifier-like strings that touch no span, without the punctuation after them."""
    taken = sorted((start, end) for _, start, end in spans)
    at = 0
    for m in _IDENTIFIER.finditer(text):
        end = m.start() + len(m[0].rstrip(_TRAILING))
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if end - m.start() >= LEAST_CHARS and (at == len(taken) or taken[at][0] >= m.end()):
            yield m.start(), end


def instances(texts: DataFrame) -> DataFrame:
    """(pattern, kind, instance) of every seed and unseen identifier; the kind of the latter is NULL."""
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                spans = base_spans(text)
                for kind, start, end in [*spans, *((None, *span) for span in unseen(text, spans))]:
                    rows += [(before, kind, _name(text[start:end])) for before in contexts(text, start)]
            yield pd.DataFrame(rows, columns=["pattern", "kind", "instance"])

    return texts.mapInPandas(find, "pattern string, kind string, instance string")


def learn_patterns(docs: DataFrame, text_col="text") -> DataFrame:
    """(pattern, of): confident patterns and the kind of what follows them.

    A pattern passes by its own instances, whatever else the corpus holds, so
    their number grows with the corpus; they stay in a table.
    """
    found = instances(docs.select(text_or_empty(text_col).alias("text")))
    edges = written(found.groupBy("pattern", "instance").agg(F.max("kind").alias("kind")), "contexts")
    support = F.count_if(F.col("kind").isNotNull())
    # Only patterns with enough seeds can pass, so the others leave the graph at once.
    likely = edges.groupBy("pattern").agg(support.alias("seeds"), F.mode("kind", True).alias("of")).where(F.col("seeds") >= LEAST_SEEDS)
    graph = written(edges.join(likely, "pattern"), "contexts")
    instance = graph.groupBy("instance").agg(F.max(F.col("kind").isNotNull().cast("double")).alias("score"))
    for _ in range(ROUNDS):
        pattern = graph.join(instance, "instance").groupBy("pattern").agg((F.sum("score") / (F.count("score") + 1)).alias("confidence"))
        doubt = F.sum(F.log1p(-F.least(F.col("confidence"), F.lit(0.999))))
        seed = F.max(F.col("kind").isNotNull().cast("double"))
        instance = written(graph.join(pattern, "pattern").groupBy("instance")
                           .agg(F.greatest(seed, 1 - F.exp(doubt)).alias("score")), "instances")
    pattern = graph.join(instance, "instance").groupBy("pattern").agg(
        (F.sum("score") / (F.count("score") + 1)).alias("confidence"), F.max("of").alias("of"))
    return written(pattern.where(F.col("confidence") >= CONFIDENT).select("pattern", "of"), "patterns")


def find_personal_data(docs: DataFrame, patterns: DataFrame | None = None, id_col="doc_id", text_col="text") -> DataFrame:
    """One row per document: id, n_email, n_ip, n_card, n_phone, base_sha256, spans.

    The counts and the digest cover matches by form; ``spans`` adds what the
    patterns found. Spans are written ``kind:start:end`` in code points, by
    kind in the order email, ip, card, phone, then by start. ``patterns`` has
    the columns pattern and of, and defaults to those learnt from ``docs``
    itself. NULL and empty texts have no spans, repeated rows give repeated
    rows, an empty table gives an empty result, and other columns are ignored.
    """
    patterns = learn_patterns(docs, text_col) if patterns is None else patterns
    plain = docs.select(column(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    kind_of = plain.schema["doc_id"].dataType.simpleString()

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                base = base_spans(text)
                line = ",".join(f"{kind}:{start}:{end}" for kind, start, end in base)
                more = [{"pattern": before, "start": start, "end": end} for start, end in unseen(text, base) for before in contexts(text, start)]
                kinds = [kind for kind, _, _ in base]
                rows.append((*map(kinds.count, KINDS), hashlib.sha256(line.encode()).hexdigest(), line, more))
            found = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "more"])
            found.insert(0, "doc_id", batch["doc_id"].array)
            yield found

    # Written, so that the row numbers that join unseen identifiers to their documents stay the same.
    marked = written(plain.mapInPandas(find, f"doc_id {kind_of}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
                                             "spans string, more array<struct<pattern: string, start: long, end: long>>")
                     .withColumn("nth", F.monotonically_increasing_id()), "personal_data")
    added = (marked.select("nth", F.inline("more")).join(patterns, "pattern")
             .groupBy("nth", "start", "end").agg(F.max_by("of", F.length("pattern")).alias("of"))  # the longer context knows better
             .groupBy("nth").agg(F.collect_list(F.concat_ws(":", "of", "start", "end")).alias("added")))
    order = F.array(*map(F.lit, KINDS))

    def place(span):
        parts = F.split(span, ":")
        return F.struct(F.array_position(order, parts[0]).alias("kind"), parts[1].cast("long").alias("start"), span.alias("span"))

    every = F.array_sort(F.transform(F.concat(F.filter(F.split("spans", ","), lambda s: s != ""), F.col("added")), place))
    spans = F.when(F.col("added").isNull(), F.col("spans")).otherwise(F.array_join(F.transform(every, lambda s: s["span"]), ","))
    return marked.join(added, "nth", "left").select(F.col("doc_id").alias(id_col), "n_email", "n_ip", "n_card", "n_phone", "base_sha256", spans.alias("spans"))
