"""Repairing the order of turns in conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Rows may be kept, given another role, deleted
or supplemented with empty turns, each at a cost. The cheapest edits follow
from a Viterbi pass from the last row to the first, which knows, for each
state of that grammar, what the rest of the conversation costs.

Rows are sorted by conversation and turn and dealt out in even parts, so a
very long conversation becomes several chunks. Each chunk starts from a
speculative cost vector, as if the conversation ended there. Chunks whose next
one turns out to begin with other costs are passed over again, until vectors
differ only by constants, which do not change any choice. The stitched costs
then lead a pass forward to the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.common import column, id_key, text_or_empty, written
from jobsignal.session import checkpointed

SPACE, STOPS = " \t\n\x0b\x0c\r", ".!?"
RENAME, DELETE, INSERT, UNFINISHED = 2, 3, 2, 1  # costs of edits, and of leaving a truncated text in
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(EMPTY, "s"): SYSTEM, (EMPTY, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = (USER, USER, ASSISTANT, USER)  # state after a turn of the user or assistant, whichever may come next
ROLE = {USER: "user", ASSISTANT: "assistant"}
THE_END = (0, 2 * INSERT, INSERT, 0)  # what it costs to end a conversation in each state

Costs = tuple[int, int, int, int]


@lru_cache(maxsize=None)
def options(state: int, initial: str, fault: str | None) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) for a row that meets ``state``, by name of the edit."""
    found = [("D", DELETE, state)]
    if fault not in ("blank", "duplicate"):
        extra = UNFINISHED if fault == "truncated" else 0
        if (state, initial) in FOLLOWS:
            found.append(("K", extra, FOLLOWS[state, initial]))
        found.append(("R", RENAME + extra, NEXT[state]))
    return found


@lru_cache(maxsize=None)
def costs_before(after: Costs, initial: str, fault: str | None) -> Costs:
    """Cheapest way to finish from each state before a row, given that after it."""
    costs = [min(cost + after[then] for _, cost, then in options(state, initial, fault)) for state in range(4)]
    for _ in range(2):  # turns inserted before the row, two at most
        costs = [min(cost, INSERT + costs[NEXT[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def relative(costs: Costs) -> Costs:
    """Costs up to a constant."""
    least = min(costs)
    return tuple(c - least for c in costs)


@lru_cache(maxsize=None)
def edits_at(state: int, after: Costs, initial: str, fault: str | None) -> tuple[str, int]:
    """The first by name of the cheapest edits from ``state`` up to and with a row, and the state after it."""
    before, edits = costs_before(after, initial, fault), ""
    while True:
        ways = [(edit, then) for edit, cost, then in options(state, initial, fault) if cost + after[then] == before[state]]
        if INSERT + before[NEXT[state]] == before[state]:
            ways.append(("I", NEXT[state]))
        edit, state = min(ways)
        edits += edit
        if edit != "I":
            return edits, state


def costs_along(rows: list[tuple[str, str | None]], end: Costs) -> list[Costs]:
    """Relative costs before each row and, as the last item, after all of them."""
    costs = [relative(end)]
    for initial, fault in reversed(rows):
        costs.append(relative(costs_before(costs[-1], initial, fault)))
    return costs[::-1]


def trace(rows: list[tuple[str, str | None]], costs: list[Costs], state: int) -> tuple[list[str], int]:
    """The edits up to and with each row, and the state after the last."""
    edits = []
    for row, after in zip(rows, costs[1:]):
        edit, state = edits_at(state, after, *row)
        edits.append(edit)
    return edits, state


def _in_order(turns: DataFrame) -> DataFrame:
    """Rows by conversation and turn, dealt out in parts that keep this order, with the first fault of each.

    The first row of a conversation with its role and text follows a mark;
    rows without one are duplicates.
    """
    kept, order = written(turns.withColumn("row", F.monotonically_increasing_id()), "turns"), ["conv", "turn", "role", "key", "row"]
    rows = kept.select("conv", "turn", "role", "text", F.sha2("text", 256).alias("key"), "row", F.lit(False).alias("mark"))
    marks = rows.groupBy("conv", "role", "key").agg(F.min(F.struct("turn", "row")).alias("at")) \
        .select("conv", "at.turn", "role", F.lit("").alias("text"), "key", "at.row", F.lit(True).alias("mark"))
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = F.when(last == "", "blank").when(~last.isin(*STOPS), "truncated")
    return checkpointed(rows.union(marks).repartitionByRange(*order).sortWithinPartitions(*order, F.desc("mark"))
                        .select("conv", "turn", "role", "text", "mark", fault.alias("fault"), id_key(F.col("conv")).alias("key")))


class Part:
    """The rows of one partition: ``runs`` has the initial and fault of each by conversation, ``places`` where they are in the partition."""

    def __init__(self):
        self.runs: list[tuple[str, list[tuple[str, str | None]]]] = []
        self.places: list[int] = []
        self.size, self.marked = 0, False

    def add(self, batch: pa.RecordBatch) -> None:
        for mark, key, role, fault in zip(*(batch.column(c).to_pylist() for c in ("mark", "key", "role", "fault"))):
            if not mark:
                if not self.runs or self.runs[-1][0] != key:
                    self.runs.append((key, []))
                self.runs[-1][1].append((role[:1], fault if fault == "blank" or self.marked else "duplicate"))
                self.places.append(self.size)
            self.marked = mark
            self.size += 1


class Chunk:
    """The rows of a conversation at the start or end of a partition; where it ends in ``end``, ``seen`` has the costs
    before it and, for each state before it, the one after it."""

    def __init__(self, part: int, key: str):
        self.part, self.key = part, key
        self.seen: dict[Costs, tuple[Costs, list[int]]] = {}
        self.end = self.start = None


def _pass_over(ordered: DataFrame, ends: list[Costs], chunks: dict[tuple[int, str], Chunk]) -> None:
    """Work out the first and last chunk of every partition for more cost vectors at their ends.

    At most two chunks a partition come to the driver, a few numbers each.
    """
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, found = Part(), []
        for batch in batches:
            part.add(batch)
        for key, rows in part.runs[:1] + part.runs[1:][-1:]:
            for number, end in enumerate(ends):
                costs = costs_along(rows, end)
                found.append((TaskContext.get().partitionId(), key, number, costs[0], [trace(rows, costs, state)[1] for state in range(4)]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), kinds)], names=["part", "key", "number", "before", "states"])

    kinds = [pa.int32(), pa.string(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32())]
    rows = ordered.select("mark", "key", "role", "fault").mapInArrow(measure, "part int, key string, number int, before array<int>, states array<int>")
    for row in sorted(rows.collect(), key=lambda r: r.part):  # a stable sort: the chunks of a partition stay in order
        chunks.setdefault((row.part, row.key), Chunk(row.part, row.key)).seen[ends[row.number]] = tuple(row.before), row.states


def _stitched(ordered: DataFrame) -> list[Chunk]:
    """The chunks of conversations that lie in several partitions, with the true costs at their end and state at their start."""
    found: dict[tuple[int, str], Chunk] = {}
    tried, ends = set(), [THE_END]
    while ends:
        _pass_over(ordered, ends, found)
        tried.update(ends)
        chunks, ends = list(found.values()), []
        for chunk, after in zip(reversed(chunks), [None, *reversed(chunks)]):
            chunk.end = THE_END
            if after and after.key == chunk.key:
                # While the costs at the end of the next chunk are new, take what precedes it under others.
                chunk.end = after.seen.get(after.end, next(iter(after.seen.values())))[0]
            if chunk.end not in tried and chunk.end not in ends:
                ends.append(chunk.end)
    for before, chunk in zip([None, *chunks], chunks):
        chunk.start = before.seen[before.end][1][before.start] if before and before.key == chunk.key else EMPTY
    return [c for b, c, a in zip([None, *chunks], chunks, [*chunks[1:], None]) if b and b.key == c.key or a and a.key == c.key]


def _edited(rows: list[tuple[str, str | None]], costs: list[Costs], state: int, ends: bool) -> Iterator[tuple[int, str, str | None]]:
    """(row or -1, edit, new role if there is one) for each edit of a chunk."""
    for i, edits in enumerate(trace(rows, costs, state)[0]):
        for edit in edits:
            if edit == "K":
                state = FOLLOWS[state, rows[i][0]]
            elif edit != "D":
                state = NEXT[state]
            yield -1 if edit == "I" else i, edit, ROLE[state] if edit in "IR" else None
    while ends and state in (SYSTEM, USER):
        state = NEXT[state]
        yield -1, "I", ROLE[state]


def repair_conversations(turns: DataFrame, conv_col="conv_id", turn_col="turn", role_col="role", text_col="text") -> DataFrame:
    """One row per edit: conv_id, place, edit, fault, turn, old_role, role, text.

    ``place`` orders the edits of a conversation. ``edit`` is K (kept), R
    (given the role of a user or assistant), D (deleted) or I (an empty turn
    inserted); without the rows of D, the table is the repaired
    conversations. ``fault`` is ``blank`` (nothing but white space),
    ``duplicate`` (role and text stood before in the conversation) or
    ``truncated`` (no full stop, exclamation or question mark at the end),
    the first that holds. Blank and duplicate rows are always deleted. Roles
    are told apart by their first character. Of equally cheap edits, those
    whose letters come first in the alphabet are taken.

    Turns are in the order of their number, NULL first; equal numbers by role,
    then by a hash of their text. NULL roles and texts count as empty, rows
    without a conversation id form one conversation, an empty table gives no
    rows, and other columns are ignored.
    """
    plain = turns.select(column(conv_col).alias("conv"), column(turn_col).alias("turn"), text_or_empty(role_col).alias("role"), text_or_empty(text_col).alias("text"))
    ordered = _in_order(plain)
    chunks = _stitched(ordered)
    last = {chunk.key: chunk for chunk in chunks}
    known = {(c.part, c.key): (c.end, c.start, c is last[c.key]) for c in chunks}

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, tables, number = Part(), [], TaskContext.get().partitionId()
        for batch in batches:
            part.add(batch)
            tables.append(pa.Table.from_batches([batch]).select(["conv", "turn", "role", "text"]))
        begun = made = 0
        rows = pa.concat_tables(tables) if tables else None
        for some in _in_groups(part.runs):
            source, convs, edits, faults, roles = [], [], [], [], []
            for key, run in some:
                end, state, ends = known.get((number, key), (THE_END, EMPTY, True))
                for i, letter, role in _edited(run, costs_along(run, end), state, ends):
                    source.append(part.places[begun + i] if i >= 0 else None)
                    convs.append(part.places[begun])
                    edits.append(letter)
                    faults.append(run[i][1] if i >= 0 else None)
                    roles.append(role)
                begun += len(run)
            old = rows.take(pa.array(source, pa.int64()))
            new_role = pc.coalesce(pa.array(roles, pa.string()), pc.if_else(pc.equal(pa.array(edits), "D"), None, old["role"]))
            places = pa.array(range(made, made + len(edits)), pa.int64())
            yield from pa.table([rows["conv"].take(pa.array(convs, pa.int64())), pc.add(places, number << 33), pa.array(edits), pa.array(faults, pa.string()),
                                 old["turn"], old["role"], new_role, pc.fill_null(old["text"], "")], names=names).to_batches()
            made += len(edits)

    names = ["conv_id", "place", "edit", "fault", "turn", "old_role", "role", "text"]
    kinds = [plain.schema[c].dataType.simpleString() for c in ("conv", "turn")]
    return ordered.mapInArrow(edit, "conv_id {}, place long, edit string, fault string, turn {}, old_role string, role string, text string".format(*kinds))


def _in_groups(runs: list, rows: int = 10_000) -> Iterator[list]:
    """Runs in groups of about so many rows."""
    group, size = [], 0
    for run in runs:
        group.append(run)
        size += len(run[1])
        if size >= rows:
            yield group
            group, size = [], 0
    if group:
        yield group


class Report:
    """What the edits of one conversation amount to."""

    def __init__(self):
        self.count = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.audit: list[str] = []
        self.text, self.empty = sha256(), True
        self.before, self.turns = None, None  # initial of the last role; first, last and number of different turns

    def add(self, edit: str, fault: str | None, turn, old_role: str | None, role: str | None, text: str) -> None:
        if fault:
            self.count[fault] += 1
        if edit != "I":
            initial = old_role[:1]
            self.count["illegal"] += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if turn is not None:
                first, last, n = self.turns or (turn, None, 0)
                self.turns = first, turn, n + (turn != last)
        self.count["cost"] += {"K": 0, "R": RENAME, "D": DELETE, "I": INSERT}[edit] + (UNFINISHED if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False
        self.audit.append(edit)

    def row(self) -> tuple:
        first, last, n = self.turns or (1, 0, 0)
        return last - first + 1 - n, *self.count.values(), "".join(self.audit), self.text.hexdigest()


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_conversations``: what was wrong, what the edits cost, and a digest of the result.

    ``gaps`` counts the numbers missing between the first and last turn;
    ``illegal`` the neighbours whose roles may not follow each other;
    ``audit`` has one letter per edit; ``repaired_sha256`` is that of the
    lines ``role:text``. A conversation is digested by one task as a stream of
    rows, since a hash has to read its text from start to end.
    """
    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, open_report = None, None
        for batch in batches:
            done = []
            for key, *row in zip(*(column.to_pylist() for column in batch.columns)):
                if open_report is None or key != conv:
                    if open_report:
                        done.append((conv, *open_report.row()))
                    conv, open_report = key, Report()
                open_report.add(*row)
            yield _report_rows(done, batch.schema.field(0).type)
            kind = batch.schema.field(0).type
        if open_report:
            yield _report_rows([(conv, *open_report.row())], kind)

    kind = edits.schema["conv_id"].dataType.simpleString()
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "edit", "fault", "turn", "old_role", "role", "text") \
        .mapInArrow(report, f"conv_id {kind}, " + ", ".join(f"{c} {'long' if c in NUMBERS else 'string'}" for c in REPORT))


NUMBERS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
REPORT = [*NUMBERS, "audit", "repaired_sha256"]


def _report_rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * (len(REPORT) + 1)
    kinds = [kind, *[pa.int64() if c in NUMBERS else pa.string() for c in REPORT]]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["conv_id", *REPORT])
