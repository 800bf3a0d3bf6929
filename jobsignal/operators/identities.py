"""One identity per employer across the spellings of its name.

Names are compared by their words, without accents and legal forms. Links
between names come from equality alone, never from comparing names pairwise:
names that differ in one letter of one word share a key in which that letter
is masked, and a name with one letter too many turns into the other when that
letter is left out. A key holds the rest of the name as well, so a frequent
word brings no names together, and one key has at most as many names as there
are letters.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsignal.operators.components import smallest_reachable
from jobsignal.session import checkpointed

# Words that name a legal form, without accents.
LEGAL_FORMS = ("cong", "ty", "cty", "tnhh", "mtv", "co", "phan", "cp", "ltd", "jsc")
MASK = "*"  # stands for any letter; no word holds it


@lru_cache(maxsize=1)
def _accented_letters() -> tuple[str, str]:
    """All characters that are a letter with accents, and the plain letter of each."""
    accented, plain = ["đ", "Đ"], ["d", "D"]
    for code in range(128, sys.maxunicode + 1):
        parts = unicodedata.normalize("NFD", chr(code))
        if len(parts) > 1 and all(unicodedata.category(part) == "Mn" for part in parts[1:]):
            accented.append(chr(code))
            plain.append(parts[0])
    return "".join(accented), "".join(plain)


def without_accents(text: Column) -> Column:
    """Letters without their accents, composed or not; đ becomes d."""
    return F.regexp_replace(F.translate(text, *_accented_letters()), r"\p{Mn}+", "")


def name_words(name: Column, legal_forms=LEGAL_FORMS) -> Column:
    """The words of a lower-cased name that tell employers apart."""
    words = F.regexp_extract_all(without_accents(name), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return F.filter(words, lambda word: ~word.isin(*legal_forms)) if legal_forms else words


def _one_letter_changed(names: DataFrame, least_letters: int, removed: bool) -> DataFrame:
    """(words, key): each key is the name with one letter masked or removed, never the first of a word.

    Only words of at least ``least_letters`` letters and no digits change, and
    they keep that many when a letter is removed.
    """
    least = least_letters + removed
    longer = names.select("words", F.split("words", " ").alias("w")).select("words", "w", F.posexplode("w").alias("i", "word")) \
        .where(F.col("word").rlike(rf"^\p{{L}}{{{least},}}$"))
    at = longer.select("words", "w", "i", "word", F.explode(F.sequence(F.lit(2), F.length("word"))).alias("at"))
    changed = F.concat(F.substring("word", F.lit(1), F.col("at") - 1), F.lit("" if removed else MASK), F.substr("word", F.col("at") + 1))
    rest = F.slice("w", F.col("i") + 2, F.size("w"))
    return at.select("words", F.array_join(F.concat(F.slice("w", F.lit(1), F.col("i")), F.array(changed), rest), " ").alias("key"))


def name_links(names: DataFrame, least_letters: int = 7) -> DataFrame:
    """(a, b): names (column ``words``, distinct) that differ by one letter of one word, or are so linked through b."""
    masked = _one_letter_changed(names, least_letters, removed=False).groupBy("key").agg(F.collect_set("words").alias("alike")).where(F.size("alike") > 1)
    replaced = masked.select(F.explode("alike").alias("a"), F.array_min("alike").alias("b")).where("a <> b")
    inserted = _one_letter_changed(names, least_letters, removed=True).join(names.select(F.col("words").alias("key")), "key") \
        .select(F.col("words").alias("a"), F.col("key").alias("b"))
    return replaced.union(inserted).distinct()


def employer_identities(names: DataFrame, legal_forms=LEGAL_FORMS, least_letters: int = 7) -> DataFrame:
    """One row per distinct name (column ``name``, trimmed and lower-cased): name, employer, spellings.

    Two names belong together if their words are the same in the same order,
    or differ in one word only, of ``least_letters`` letters or more, by one
    letter other than the first that is inserted, left out or replaced; and if
    other names link them. ``employer`` is the first of its names, and
    ``spellings`` their number. A name without words stays alone; NULL names
    are left out.
    """
    named = names.select("name").where(F.col("name").isNotNull()).distinct() \
        .select("name", F.array_join(name_words(F.col("name"), legal_forms), " ").alias("words")).transform(checkpointed)
    spelt = named.where("words <> ''").select("words").distinct()
    roots = smallest_reachable(name_links(spelt, least_letters)).withColumnRenamed("node", "words")
    # Names without words get a group of their own; no words begin with a space.
    group = F.coalesce("root", F.when(F.col("words") == "", F.concat(F.lit(" "), "name")).otherwise(F.col("words")))
    grouped = named.join(roots, "words", "left").select("name", group.alias("group"))
    employers = grouped.groupBy("group").agg(F.min("name").alias("employer"), F.count(F.lit(1)).alias("spellings"))
    return grouped.join(employers, "group").select("name", "employer", "spellings")
