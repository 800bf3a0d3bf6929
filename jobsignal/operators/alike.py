"""Employers whose sets of skills are most alike.

Employers with the same set of skills count as one group, and groups are
compared. Sets of sizeable employers hold a good part of the vocabulary, so
any two share skills, and no index on single skills would keep them apart.
So all groups are compared, but cheaply: a set is a few integers with a bit
per skill. Groups are dealt into blocks, and a task compares one block with
another, so its memory doesn't depend on the number of employers.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.operators.companies import with_company_key
from jobsignal.operators.rows import explode_elements
from jobsignal.session import stored

# The comparison below is shipped to the Python workers by value, so the
# executors need NumPy and PyArrow but not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 8192  # groups in a block, about
SLICE = 64  # groups that a task compares with a block at a time
WORD = 63  # skills in an integer, which so stays positive
NEAREST = pa.schema({"group": pa.list_(pa.int64()), "other": pa.list_(pa.int64()), "first_key": pa.string(), "jaccard": pa.float64()})


def employer_skill_sets(current_skills: DataFrame, least_postings: int = 20) -> DataFrame:
    """(company_key, skills) of employers with enough current postings; skills is the sorted union of theirs."""
    keyed = with_company_key(current_skills.select("company", "skills"))
    sizes = keyed.groupBy("company_key").agg(F.count(F.lit(1)).alias("postings")).where(F.col("postings") >= least_postings)
    sets = explode_elements(keyed, "skills", "skill", keep=["company_key"]).distinct().groupBy("company_key").agg(F.array_sort(F.collect_set("skill")).alias("skills"))
    return sizes.join(sets, "company_key").select("company_key", "skills")


def _first_of_group(rows: DataFrame, top: int, order: list) -> DataFrame:
    """The first rows of each ``group``, by an order that tasks apply before they shuffle."""
    return rows.withColumn("place", F.row_number().over(Window.partitionBy("group").orderBy(*order))).where(F.col("place") <= top).drop("place")


def _skill_bits(skills: list[str]) -> Column:
    """The column ``skills`` as integers with a bit for each of ``skills``."""
    def word(part: list[str]) -> Column:
        bit = F.create_map(*[c for i, s in enumerate(part) for c in (F.lit(s), F.lit(1 << i).cast("bigint"))])
        return F.aggregate("skills", F.lit(0).cast("bigint"), lambda bits, s: bits.bitwiseOR(F.coalesce(bit[s], F.lit(0).cast("bigint"))))

    return F.array(*[word(skills[at:at + WORD]) for at in range(0, len(skills), WORD)])


def _words(groups: pa.Table) -> np.ndarray:
    """The integers of each group's set, one array for each place."""
    return groups["group"].combine_chunks().flatten().to_numpy().reshape(groups.num_rows, -1).T


def _nearest_in_block(top: int):
    """A function from two blocks to each left group's ``top`` nearest of the right ones."""
    def compare(seeking: pa.Table, others: pa.Table) -> pa.Table:
        if not (seeking.num_rows and others.num_rows):
            return NEAREST.empty_table()
        others = others.sort_by("first_key")
        left, right = _words(seeking), _words(others)
        size = np.bitwise_count(right).sum(axis=0, dtype=np.int32)
        found = []
        for at in range(0, seeking.num_rows, SLICE):
            part = left[:, at:at + SLICE, None]
            shared = sum(np.bitwise_count(a & b).astype(np.int32) for a, b in zip(part, right))
            total = np.bitwise_count(part).sum(axis=0, dtype=np.int32) + size - shared
            jaccard = shared / total
            jaccard[shared == total] = 0  # the group itself
            row = np.arange(len(jaccard))
            for _ in range(min(top, others.num_rows)):
                best = jaccard.argmax(axis=1)  # of equals the first, by key
                found.append((row + at, best, jaccard[row, best]))
                jaccard[row, best] = 0
        group, other, jaccard = (np.concatenate(c) for c in zip(*found))
        some = jaccard > 0
        near = others.take(other[some])
        return pa.table([seeking["group"].take(group[some]), near["group"], near["first_key"], jaccard[some]], NEAREST)

    return compare


def _nearest(seeking: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """(group, other, first_key, jaccard): the ``top`` other groups nearest to each of ``seeking``, ties to the first key."""
    blocks = groups.count() // BLOCK + 1
    block, all_blocks = F.pmod(F.xxhash64("group"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<bigint>"))
    left = seeking.select("group", block.alias("mine"), all_blocks.alias("theirs"))
    right = groups.select("group", "first_key", block.alias("theirs"), all_blocks.alias("mine"))
    pairs = left.groupBy("mine", "theirs").cogroup(right.groupBy("mine", "theirs")).applyInArrow(
        _nearest_in_block(top), "group array<bigint>, other array<bigint>, first_key string, jaccard double")
    return _first_of_group(pairs, top, [F.desc("jaccard"), "first_key"])


def most_alike(sets: DataFrame, top: int = 5) -> DataFrame:
    """(company_key, rank, other_key, jaccard): the ``top`` employers that share the largest part of their skills.

    ``sets`` has company_key, each once, and skills. The part is that of the
    skills of both together. Ties go to the first key; employers without a
    skill in common are never listed. The different skills, at most those of
    the vocabulary, are read on the driver.
    """
    sets = stored(sets.where(F.size("skills") > 0), "alike/sets")
    skills = sorted(r.skill for r in sets.select(F.explode("skills").alias("skill")).distinct().collect())
    if not skills:
        return sets.select("company_key", F.lit(0).alias("rank"), F.col("company_key").alias("other_key"), F.lit(0.0).alias("jaccard"))
    keyed = stored(sets.select("company_key", _skill_bits(skills).alias("group")), "alike/keyed")
    # The first members of a group are all that others, or the group itself, can list.
    members = stored(_first_of_group(keyed, top + 1, ["company_key"]), "alike/members")
    groups = stored(members.groupBy("group").agg(F.min("company_key").alias("first_key"), F.count(F.lit(1)).alias("members")), "alike/groups")

    # An employer among the first ``top`` is always in one of the ``top`` nearest groups, as each of these has a member before it otherwise.
    nearest = stored(_nearest(groups.where(F.col("members") <= top), groups, top), "alike/nearest")
    listable = members.select(F.col("group").alias("other"), F.col("company_key").alias("other_key"))
    others = nearest.join(listable, "other").select("group", "other_key", "jaccard") \
        .union(members.select("group", F.col("company_key").alias("other_key"), F.lit(1.0).alias("jaccard")))
    listed = others.groupBy("group").agg(F.array_sort(F.collect_list(F.struct((-F.col("jaccard")).alias("less"), "other_key"))).alias("others"))
    own = keyed.select("company_key", "group").join(listed, "group")
    rest = F.slice(F.filter("others", lambda o: o["other_key"] != F.col("company_key")), 1, top)
    return own.select("company_key", F.posexplode(rest).alias("at", "o")) \
        .select("company_key", (F.col("at") + 1).alias("rank"), "o.other_key", (-F.col("o.less")).alias("jaccard"))
