"""Conversation repair against a search over all edits. All conversations are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from jobsignal.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn int, role string, text string, place string, `edit` int"
LEGAL = {"s", "u", "su", "ua", "au"}


def faults_of(rows):
    seen, faults = set(), []
    for role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
    return faults


def cheapest(rows):
    """(cost, letters of the edits, repaired rows), least first, by trying edits in order of cost."""
    faults, heap, done = faults_of(rows), [(0, "", 0, "", None)], set()
    while True:
        cost, audit, i, last, path = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            out = []
            while path:
                path, turn = path
                out.append(turn)
            return cost, audit, out[::-1]
        for role in ("user", "assistant"):
            if last + role[0] in LEGAL:
                heapq.heappush(heap, (cost + 2, audit + "I", i, role[0], (path, (role, ""))))
        if i == len(rows):
            continue
        (role, text), fault = rows[i], faults[i]
        heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, path))
        if fault not in ("blank", "duplicate"):
            cost += fault == "truncated"
            if role and last + role[0] in LEGAL:
                heapq.heappush(heap, (cost, audit + "K", i + 1, role[0], (path, (role, text))))
            for new in ("user", "assistant"):
                if last + new[0] in LEGAL:
                    heapq.heappush(heap, (cost + 2, audit + "R", i + 1, new[0], (path, (new, text))))


def expected(rows):
    """Report of a conversation given as (turn, role, text)."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0], r[1], hashlib.sha256(r[2].encode()).hexdigest()))
    turns, faults = [t for t, *_ in rows if t is not None], faults_of([r[1:] for r in rows])
    cost, audit, out = cheapest([r[1:] for r in rows])
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *map(faults.count, ("blank", "duplicate", "truncated")), illegal,
            cost, audit, hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest())


def random_rows(rng, n):
    texts = ["Yes.", "No", "", " \t", None, "Why?", "So what!  ", "hm..", *(f"text {i}." for i in range(n)), *(f"cut {i}" for i in range(n // 2))]
    return [(rng.choice([i, i, i, i + 1, None]), rng.choice(["user", "assistant"] * 4 + ["system", "tool", "", None]), rng.choice(texts)) for i in range(n)]


def reports(spark, conversations, parts=4):
    rows = [(c, *row, "x", 1) for c, rows in conversations.items() for row in rows]
    random.Random(1).shuffle(rows)
    edits = repair.repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(parts))
    return {r.conv_id: tuple(r)[1:] for r in repair.repair_report(edits).collect()}


def test_small_conversations(spark):
    rng = random.Random(3)
    conversations = {c: random_rows(rng, rng.randrange(1, 9)) for c in range(400)}
    conversations[None] = [(1, "user", "Hello?"), (2, "assistant", "Yes."), (2, "assistant", "Yes.")]
    assert reports(spark, conversations) == {c: expected(rows) for c, rows in conversations.items()}


@pytest.fixture
def many_parts(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_long_conversations_are_stitched(spark, many_parts):
    """Conversations over many partitions: random ones, a legal one out of step, copies of one row, and nothing but blanks."""
    rng = random.Random(4)
    conversations = {1: random_rows(rng, 700), 2: [(i, ("assistant", "user")[i % 2], f"turn {i}.") for i in range(401)],
                     3: [(5, "user", "Again?")] * 300, 4: [(i, "user", " ") for i in range(300)], 5: random_rows(rng, 3), 6: random_rows(rng, 500)}
    assert reports(spark, conversations, parts=7) == {c: expected(rows) for c, rows in conversations.items()}


def test_edits_rebuild_the_conversation(spark):
    turns = spark.createDataFrame([(1, 0, "system", "Be kind.", "x", 1), (1, 1, "assistant", "Hello.", "x", 1), (1, 2, "tool", "Odd.", "x", 1)], SCHEMA)
    edits = repair.repair_conversations(turns).orderBy("place").collect()
    assert [(r.edit, r.old_role, r.role, r.text) for r in edits] == [
        ("K", "system", "system", "Be kind."), ("R", "assistant", "user", "Hello."), ("R", "tool", "assistant", "Odd.")]
    none = repair.repair_conversations(turns.limit(0))
    assert none.count() == repair.repair_report(none).count() == 0
