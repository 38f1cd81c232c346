"""Repair of conversations whose turns are missing, repeated, blank or out of turn.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant
turn. Turns can be kept, given another role, deleted or inserted, each at a cost. The cheapest repair is
found by Knuth's lightest-derivation search: an item states that some rows are dealt with and what
the turns so far end in, each edit deduces a further item from one, and an agenda yields the items by
(cost, rows, edits). No deduction leads to a smaller item, so an item is final when it comes up
first, and the repair is found when that happens to the goal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from hirelake.llm.shared import saved, text_key
from hirelake.llm.words import WHITESPACE

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What an undeleted truncated turn adds.
TRUNCATED = 1

#: What the turns so far end in, and where a turn with the given role initial leads.
START, SYSTEM, USER, PAIR, GOAL = range(5)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": PAIR}, PAIR: {"u": USER}}
#: The role that a turn can be given, or inserted with, at each of these points.
FITTING = {START: "user", SYSTEM: "user", USER: "assistant", PAIR: "user"}

#: A row as (role initial, fault), and the cost and edits of reaching a point.
Row = tuple[str, str | None]
Reached = dict[int, tuple[int, str]]


def lightest(reached: Reached, rows: list[Row], last: bool) -> Reached:
    """The cheapest ways through ``rows`` from the points in ``reached``; of equal costs, the least edits.

    Gives the way to the goal if these are the last rows, else those to every point that can still
    be part of the best repair.
    """
    agenda = [(cost, 0, edits, point) for point, (cost, edits) in reached.items()]
    agenda.sort()
    final: set[tuple[int, int]] = set()
    ends: Reached = {}
    while agenda and len(ends) < len(NEXT):
        cost, at, edits, point = heappop(agenda)
        if (at, point) in final:
            continue
        final.add((at, point))
        if point == GOAL:
            return {GOAL: (cost, edits)}

        def deduce(edit: str, to: int, more: int = 0) -> None:
            heappush(agenda, (cost + COSTS[edit] + more, at + (edit != INSERT), edits + edit, to))

        fitting = NEXT[point][FITTING[point][0]]
        deduce(INSERT, fitting)
        if at < len(rows):
            initial, fault = rows[at]
            deduce(DELETE, point)
            if fault not in ("blank", "duplicate"):
                flaw = TRUNCATED * (fault == "truncated")
                deduce(REROLE, fitting, flaw)
                if initial in NEXT[point]:
                    deduce(KEEP, NEXT[point][initial], flaw)
        elif not last:
            ends[point] = (cost, edits)
        elif point in (START, PAIR):
            heappush(agenda, (cost, at + 1, edits, GOAL))
    # From a complete pair, 3 more pay for whatever any other point allows: delete a system turn, or insert a user.
    return {point: way for point, way in ends.items() if way[0] <= ends[PAIR][0] + COSTS[DELETE]}


def numbered_turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(conv, row, turn, role, text, fault), stored; rows count from 0 by turn, nulls first, then role and text."""
    text = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), text(role_col).alias("role"), text(text_col).alias("text"))
    end = F.substring(F.rtrim("text", F.lit(WHITESPACE.decode())), -1, 1)
    order = ("turn", "role", "text")
    earlier = F.row_number().over(Window.partitionBy("conv", "role", "key").orderBy("turn")) > 1
    fault = F.when(end == "", "blank").when(earlier, "duplicate").when(~end.isin(".", "!", "?"), "truncated")
    return saved(rows.repartition("conv").withColumn("key", text_key(F.col("text"))).withColumn("fault", fault).drop("key")
                 .withColumn("row", F.row_number().over(Window.partitionBy("conv").orderBy(*order)).cast("long") - 1))


class _Conversation:
    """Counts and the cheapest repair of one conversation, read row by row."""

    def __init__(self, conv, stretch: int):
        self.conv, self.stretch = conv, stretch
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.turns = 0
        self.first_turn = self.last_turn = self.initial = None
        self.rows: list[Row] = []
        self.settled: list[str] = []
        self.reached: Reached = {START: (0, "")}

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        if fault:
            self.counts[fault] += 1
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.rows.append((initial, fault))
        if len(self.rows) == self.stretch:
            self._advance(last=False)

    def _advance(self, last: bool) -> None:
        self.reached, self.rows = lightest(self.reached, self.rows, last), []
        same = commonprefix([edits for _, edits in self.reached.values()])
        self.settled.append(same)
        self.reached = {point: (cost, edits[len(same):]) for point, (cost, edits) in self.reached.items()}

    def plan(self) -> tuple:
        self._advance(last=True)
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv, gaps, *self.counts.values(), self.illegal, self.reached[GOAL][0], "".join(self.settled))


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def plan_repairs(numbered: DataFrame, stretch: int = 64) -> DataFrame:
    """(conv, gaps, blank, duplicate, truncated, illegal, cost, audit) for ``numbered_turns``.

    Each task passes through its conversations ``stretch`` rows at a time. It keeps the few ways that
    can still become the best repair, and of those only the edits in which they differ.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done, kinds = [], [batch.schema.field(0).type, *[pa.int64()] * len(COUNTS), pa.string()]
            for conv, turn, initial, fault in zip(*(c.to_pylist() for c in batch.columns[:4])):
                if now is None or now.conv != conv:
                    if now:
                        done.append(now.plan())
                    now = _Conversation(conv, stretch)
                now.add(turn, initial, fault)
            yield _batch(done, *kinds, names=names)
        if now:
            yield _batch([now.plan()], *kinds, names=names)

    names = ["conv", *COUNTS, "audit"]
    kind = numbered.schema["conv"].dataType.simpleString()
    rows = numbered.select("conv", F.col("turn").cast("long"), F.substring("role", 1, 1), "fault", "row")
    schema = ", ".join([f"conv {kind}", *(f"{n} long" for n in COUNTS), "audit string"])
    return saved(rows.repartition("conv").sortWithinPartitions("conv", "row").mapInArrow(run, schema))


def _batch(rows: list[tuple], *kinds: pa.DataType, names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def apply_repairs(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: (conv, position, role, text, edit), in order within each task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, point, position = "", 0, START, 0
        for batch in batches:
            out = []
            for conv, row, role, text in zip(*(c.to_pylist() for c in batch.columns)):
                if row < 0:  # the plan comes before the conversation's rows
                    edits, at, point, position = text, 0, START, 0
                mine = row >= 0
                while mine or edits[at:at + 1] == INSERT:
                    edit, at = edits[at], at + 1
                    if edit != DELETE:
                        new = role if edit == KEEP else FITTING[point]
                        out.append((conv, position, new, "" if edit == INSERT else text, edit))
                        point, position = NEXT[point][new[0]], position + 1
                    mine = mine and edit == INSERT
            yield _batch(out, batch.schema.field(0).type, *[pa.int64(), pa.string(), pa.string(), pa.string()], names=names)

    names = ["conv", "position", "role", "text", "edit"]
    plan = plans.select("conv", F.lit(-1).cast("long").alias("row"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = numbered.select("conv", "row", "role", "text").unionAll(plan).repartition("conv").sortWithinPartitions("conv", "row")
    return rows.mapInArrow(run, f"conv {numbered.schema['conv'].dataType.simpleString()}, position long, role string, text string, edit string")


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """The repaired turns, and a row per conversation that says what was wrong and what was done.

    Turns are (conv, position, role, text, edit); reports are (conv, gaps, blank, duplicate, truncated,
    illegal, cost, audit). A row's first fault counts: no text but white space, role and text of an earlier
    row, or an end without a full stop, exclamation or question mark. ``gaps`` is how many turn numbers
    are missing, ``illegal`` how many neighbours don't alternate, and ``audit`` lists the edits:
    K(eep), R(erole), D(elete), I(nsert). Blank and duplicate rows are always deleted. Rows go by turn,
    nulls first, then by role and text; null roles and texts count as empty, and a null conversation
    id is a conversation.
    """
    numbered = numbered_turns(turns, conv_col, turn_col, role_col, text_col)
    plans = plan_repairs(numbered)
    return apply_repairs(numbered, plans), plans


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per id in ``conversations``: its report, and the digest of its repaired turns.

    Both frames have the column ``conv_id``. The digest is that of ``role:text`` of every turn, joined by
    line feeds. A conversation without turns has no faults, no edits and the digest of no text.
    """
    repaired, plans = repair_conversations(turns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = digest = None
        for batch in batches:
            done, kinds = [], (batch.schema.field(0).type, pa.string())
            for conv_, position, role, text in zip(*(c.to_pylist() for c in batch.columns[:4])):
                if position == 0:
                    if digest:
                        done.append((conv, digest.hexdigest()))
                    conv, digest = conv_, hashlib.sha256()
                digest.update(f"{chr(10) * (position > 0)}{role}:{text}".encode())
            yield _batch(done, *kinds, names=names)
        if digest:
            yield _batch([(conv, digest.hexdigest())], *kinds, names=names)

    names = ["conv", "repaired_sha256"]
    digests = repaired.mapInArrow(run, f"conv {plans.schema['conv'].dataType.simpleString()}, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id")).distinct()
    found = ids.join(plans.withColumnRenamed("conv", "known"), F.col("conv_id").eqNullSafe(F.col("known")), "left")
    found = found.join(digests, F.col("conv_id").eqNullSafe(F.col("conv")), "left")
    return found.select("conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in COUNTS], F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
