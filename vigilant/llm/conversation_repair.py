"""The cheapest repair that gives every conversation its legal order of roles.

A repaired conversation is empty or an optional system message followed by pairs of
user and assistant.  Each message is kept, gets another role or is deleted; empty
messages may be inserted anywhere.  Viterbi's algorithm finds the cheapest edits:
from the end backwards, a vector holds what the rest of the conversation costs from
each state.  Of equally cheap repairs the one whose edits' initials come first in
the alphabet is traced forwards along these costs.

Messages lie in ordered partitions, and a long conversation covers many of them.
All partitions run at once, each from a guess of the costs behind it.  Costs that
differ by a constant lead to the same choices, and few messages suffice to make
them so whatever the guess was.  Where they are not, the partition runs again from
what its neighbour has found, until no costs change.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
#: States: nothing yet, after the system message, after a user, after an assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after each role, for each state where it may follow.
FOLLOWS = {NOTHING: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: The role that may be inserted or given: never system.
GIVEN = {NOTHING: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
ROLE_NAMES = {"u": "user", "a": "assistant"}
LEGAL_NEIGHBOURS = {"su", "ua", "au"}
SPACE = " \t\n\x0b\x0c\r"

Costs = tuple[int, int, int, int]
#: An edit's initial, and the role that it gives.
Edit = tuple[str, str | None]


def with_inserts(costs: list[int]) -> list[int]:
    """The least costs if any number of messages is inserted first."""
    for _ in range(2):  # more than two inserts in a row never pay
        costs = [min(cost, INSERT + costs[FOLLOWS[state][GIVEN[state]]]) for state, cost in enumerate(costs)]
    return costs


def level(costs: list[int]) -> Costs:
    """Costs up to a constant."""
    return tuple(cost - min(costs) for cost in costs)


#: Behind the last message only complete pairs are free.
END: Costs = level(with_inserts([0, 1 << 20, 1 << 20, 0]))


def choices(fault: str | None, role: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Initial, cost and next state of what may be done with a message, by alphabet."""
    yield "D", DELETE, state
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        if role in FOLLOWS[state]:
            yield "K", KEEP + extra, FOLLOWS[state][role]
        yield "R", REROLE + extra, FOLLOWS[state][GIVEN[state]]


@cache
def step_back(behind: Costs, fault: str | None, role: str) -> Costs:
    """Costs in front of a message, from those behind it."""
    return level(_in_front(behind, fault, role))


def _in_front(behind: Costs, fault: str | None, role: str) -> list[int]:
    return with_inserts([min(cost + behind[state] for _, cost, state in choices(fault, role, before))
                         for before in range(4)])


@cache
def step_forward(behind: Costs, fault: str | None, role: str, state: int) -> tuple[tuple[Edit, ...], int, int]:
    """The edits at a message, inserts before it included, their cost and the next state."""
    front = _in_front(behind, fault, role)
    edits, paid = [], 0
    while True:
        best = next((choice for choice in choices(fault, role, state)
                     if choice[1] + behind[choice[2]] == front[state]), None)
        given = GIVEN[state]
        inserted = FOLLOWS[state][given]
        if INSERT + front[inserted] == front[state] and not (best and best[0] == "D"):
            edits.append(("I", ROLE_NAMES[given]))
            paid, state = paid + INSERT, inserted
            continue
        name, cost, after = best
        return (*edits, (name, ROLE_NAMES[given] if name == "R" else None)), paid + cost, after


#: Messages inserted behind the last one, by state.
CLOSING = {NOTHING: (), ASSISTANT: (), USER: (("I", "assistant"),), SYSTEM: (("I", "user"), ("I", "assistant"))}


def with_faults(messages: DataFrame) -> DataFrame:
    """One row per distinct message of a turn with its number of ``copies`` and
    the ``fault`` of the first of them: blank, duplicate or truncated."""
    blank_if_null = [F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    distinct = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *blank_if_null).groupBy(
        "conv_id", "turn", "role", "text").agg(F.count("*").alias("copies"))
    same = F.md5(F.concat_ws("\n", F.base64(F.encode("role", "UTF-8")), "text"))
    marked = distinct.withColumn("same", same)
    firsts = marked.groupBy("conv_id", "same").agg(F.min(F.struct("turn")).alias("first"))
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (F.when(last == "", "blank")
             .when(~F.struct("turn").eqNullSafe(F.col("first")), "duplicate")
             .when(~last.isin(".", "!", "?"), "truncated"))
    joined = marked.join(firsts.withColumnsRenamed({"conv_id": "_conv", "same": "_same"}),
                         F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("same") == F.col("_same")))
    return joined.select("conv_id", "turn", "role", "text", "copies", fault.alias("fault"))


def in_order(messages: DataFrame, partitions: int | None) -> DataFrame:
    """Rows of ``with_faults`` from the last to the first, with the number
    ``part`` of the partition that each lies in.  Written once, so that all
    passes see the same partitions."""
    n = partitions or int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("conv_id"), F.desc("turn"), F.desc("role")]
    fixed = (messages.repartitionByRange(n, *order, F.desc(F.substring("text", 1, 32)))
             .sortWithinPartitions(*order, F.desc("text")).checkpoint(eager=True))
    return fixed.withColumn("part", F.spark_partition_id()).withColumn("initial", F.substring("role", 1, 1))


class Border(NamedTuple):
    """A partition's first and last conversation, whether they are the only one,
    and the costs in front of its last row."""

    first: int | None
    last: int | None
    whole: bool
    costs: Costs


def _columns(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch[name].to_pylist() for name in names))


def _borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The border of each partition, with the costs at the end of its first
    conversation guessed to be those of a finished one."""
    costs, whole = None, True
    for batch in batches:
        for part, conv_id, fault, role in _columns(batch, "part", "conv_id", "fault", "initial"):
            if costs is None:
                first, costs = conv_id, END
            elif conv_id != last:
                whole, costs = False, END
            last, costs = conv_id, step_back(costs, fault, role)
    if costs:
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([first], pa.int64()), pa.array([last], pa.int64()),
             pa.array([whole]), pa.array([costs], pa.list_(pa.int32()))],
            ["part", "first", "last", "whole", "costs"])


def _fixed_up(starts: dict[int, tuple[Costs, Costs]]):
    """New costs in front of partitions that lie in one conversation, from the
    former and the right costs behind them.  Once both are level the rest is as
    it was, and nothing is returned."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = former = right = None
        for batch in batches:
            for part, fault, role in _columns(batch, "part", "fault", "initial"):
                if former is None:
                    former, right = starts[part]
                if former == right:
                    break
                former, right = step_back(former, fault, role), step_back(right, fault, role)
        if former != right:
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([right], pa.list_(pa.int32()))], ["part", "costs"])
    return run


def stitched_starts(ordered: DataFrame) -> dict[int, Costs]:
    """The costs behind the first row of each partition.  The driver holds one
    row per partition."""
    rows = ordered.select("part", "conv_id", "fault", "initial")
    borders = {row["part"]: Border(row["first"], row["last"], row["whole"], tuple(row["costs"]))
               for row in rows.mapInArrow(
                   _borders, "part int, first long, last long, whole boolean, costs array<int>").collect()}
    starts = dict.fromkeys(borders, END)
    while True:
        changed, before = {}, None
        for part, border in sorted(borders.items()):
            right = before.costs if before and before.last == border.first else END
            if right != starts[part]:
                if border.whole:
                    changed[part] = (starts[part], right)
                starts[part] = right
            before = border
        if not changed:
            return starts
        again = rows.filter(F.col("part").isin(*changed)).mapInArrow(_fixed_up(changed), "part int, costs array<int>")
        for row in again.collect():
            borders[row["part"]] = borders[row["part"]]._replace(costs=tuple(row["costs"]))


def _with_costs(starts: dict[int, Costs]):
    """Rows with ``behind``, what the rest of their conversation costs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs = current = None
        for batch in batches:
            behind = []
            for part, conv_id, fault, role in _columns(batch, "part", "conv_id", "fault", "initial"):
                if costs is None:
                    costs = starts[part]
                elif conv_id != current:
                    costs = END
                current = conv_id
                behind.append(costs)
                costs = step_back(costs, fault, role)
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in _ROW), pa.array(behind, pa.list_(pa.int32()))], [*_ROW, "behind"])
    return run


_ROW = ["conv_id", "turn", "role", "text", "copies", "fault"]


def plan_repairs(messages: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every distinct message of a turn with its fault and the costs behind it,
    from which ``repaired_messages`` and ``repair_report`` trace the edits.

    ``messages`` has conv_id, turn, role and text.  A message's place is its turn
    (null comes first), then role and text.  Null roles and texts count as a
    space, a null conv_id as a conversation of its own.  A message is *blank*
    without any text but white space, a *duplicate* if its role and text occurred
    before in the conversation, and *truncated* if its text doesn't end in ``.``,
    ``!`` or ``?``.  Blank and duplicate ones must go; a truncated one costs more
    to keep.
    """
    ordered = in_order(with_faults(messages), partitions)
    rows = ordered.select(*_ROW, "part", "initial").mapInArrow(
        _with_costs(stitched_starts(ordered)),
        "conv_id long, turn long, role string, text string, copies long, fault string, behind array<int>")
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")


class _Conversation:
    """Traces one conversation's repair message by message."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.state, self.cost = conv_id, NOTHING, 0

    def add(self, turn, role: str, text: str, copies: int, fault: str | None, behind: list[int]) -> None:
        edits, cost, self.state = step_forward(tuple(behind), fault, role[:1], self.state)
        self.cost += cost + (copies - 1) * DELETE
        for name, given in edits:
            self.edit(name, given or role, "" if name == "I" else text)
        for _ in range(copies - 1):
            self.edit("D", role, text)

    def close(self) -> None:
        for name, given in CLOSING[self.state]:
            self.cost += INSERT
            self.edit(name, given, "")

    def edit(self, name: str, role: str, text: str) -> None:
        raise NotImplementedError


class _Messages(_Conversation):
    """The messages of the repaired conversation."""

    def __init__(self, conv_id: int | None):
        super().__init__(conv_id)
        self.place, self.rows = 0, []

    def edit(self, name: str, role: str, text: str) -> None:
        if name != "D":
            self.rows.append((self.conv_id, self.place, role, text, name))
            self.place += 1


class _Report(_Conversation):
    """Faults, cost, edits and checksum of a conversation, in flat memory but for the edits."""

    def __init__(self, conv_id: int | None):
        super().__init__(conv_id)
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.illegal, self.role = 0, None
        self.audit, self.digest, self.line_end = [], hashlib.sha256(), ""
        self.rows = []

    def add(self, turn, role: str, text: str, copies: int, fault: str | None, behind: list[int]) -> None:
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        if fault:
            self.faults[fault] += 1
        self.faults["blank" if fault == "blank" else "duplicate"] += copies - 1
        self.illegal += copies - 1 + (self.role is not None and self.role + role[:1] not in LEGAL_NEIGHBOURS)
        self.role = role[:1]
        super().add(turn, role, text, copies, fault, behind)

    def edit(self, name: str, role: str, text: str) -> None:
        self.audit.append(name)
        if name != "D":
            self.digest.update(f"{self.line_end}{role}:{text}".encode("utf-8", "surrogatepass"))
            self.line_end = "\n"

    def close(self) -> None:
        super().close()
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        self.rows.append((self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost,
                          "".join(self.audit), self.digest.hexdigest()))


def _traced(planned: DataFrame, kind: type[_Conversation], schema: str) -> DataFrame:
    """The rows that conversations of a ``kind`` gather, passed on whenever a batch ends."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [[]] * len(arrow)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], arrow.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            rows = []
            for conv_id, *message in _columns(batch, *_ROW, "behind"):
                if current is None or conv_id != current.conv_id:
                    if current:
                        current.close()
                        rows += current.rows
                    current = kind(conv_id)
                current.add(*message)
            if current:
                rows += current.rows
                current.rows = []
            yield batch_of(rows)
        if current:
            current.close()
            yield batch_of(current.rows)
    return planned.mapInArrow(run, schema)


def repaired_messages(planned: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), role, text and the
    edit's initial (K, R or I).  A conversation of which nothing is left has no row."""
    return _traced(planned, _Messages, "conv_id long, place long, role string, text string, edit string")


def repair_report(planned: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: gaps in its turns, blank, duplicate, truncated
    and illegally following messages, the repair's cost, its edits' initials in
    order (``audit``) and the SHA-256 of the repaired ``role:text`` lines.

    ``conversations`` may name further conv_ids; those without messages have
    nothing to repair.  A conversation's rows stream through one task, because the
    checksum needs them in order, in memory that only the edits' initials add to.
    """
    report = _traced(planned, _Report, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                                       "illegal long, cost long, audit string, repaired_sha256 string")
    if conversations is None:
        return report
    named = conversations.select(F.col("conv_id").cast("long").alias("_named")).distinct()
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return named.join(report, F.col("_named").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_named").alias("conv_id"), *[F.coalesce(name, F.lit(0)).alias(name) for name in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
