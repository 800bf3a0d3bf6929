"""The term vocabulary the taggers search for, and its validation.

The vocabulary is a configuration table of fixed size (about 150 terms). The
taggers inline it into one projection as literals, so it is read once on the
driver behind a hard size check; checking and reporting on it are Spark jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.config import FAMILIES


@dataclass(frozen=True)
class Term:
    family: str
    ord: int
    term: str
    is_regex: bool


def regex_compiles(c) -> "F.Column":
    """True when the string compiles as a JVM regular expression."""
    c = F.col(c) if isinstance(c, str) else c
    return F.call_function("try_reflect", F.lit("java.util.regex.Pattern"), F.lit("compile"), c).isNotNull()


class Vocabulary:
    """Terms per family in list order; each term kept once per family.

    Regex terms that do not compile can never match and are left out.
    """

    def __init__(self, terms):
        by_family: dict[str, list[Term]] = {}
        for t in sorted(terms, key=lambda t: (t.family, t.ord)):
            seen = by_family.setdefault(t.family, [])
            if all(s.term != t.term for s in seen):
                seen.append(t)
        self._by_family = {k: tuple(v) for k, v in by_family.items()}

    @classmethod
    def from_dataframe(cls, vocab: DataFrame) -> "Vocabulary":
        rows = (
            vocab.select("family", "ord", "term", "is_regex",
                         (~F.col("is_regex") | regex_compiles("term")).alias("usable"))
            .collect()  # a configuration table of fixed size
        )
        return cls(Term(r.family, int(r.ord), r.term, bool(r.is_regex)) for r in rows if r.usable)

    def family(self, family: str) -> tuple[Term, ...]:
        return self._by_family.get(family, ())

    @property
    def families(self) -> tuple[str, ...]:
        known = [f for f in FAMILIES if f in self._by_family]
        return tuple(known + sorted(f for f in self._by_family if f not in FAMILIES))


def validate_vocabulary(vocab: DataFrame) -> DataFrame:
    """One row per vocabulary row with its problems flagged.

    repeated: an identical term sits at a lower ord of the same family.
    other_families: the other families holding an identical term, sorted.
    padded: the term starts or ends with a space.
    invalid_regex: a regex term that does not compile.
    """
    per_family = Window.partitionBy("family", "term").orderBy("ord")
    families = (
        vocab.select("term", "family").distinct()
        .groupBy("term").agg(F.array_sort(F.collect_list("family")).alias("_families"))
    )
    return (
        vocab.withColumn("repeated", F.row_number().over(per_family) > 1)
        .join(families, "term", "left")
        .select(
            "family", "ord", "term", "repeated",
            F.array_remove(F.coalesce("_families", F.array().cast("array<string>")), F.col("family"))
            .alias("other_families"),
            (F.col("term").startswith(" ") | F.col("term").endswith(" ")).alias("padded"),
            (F.col("is_regex") & ~regex_compiles("term")).alias("invalid_regex"),
        )
    )
