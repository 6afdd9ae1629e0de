"""Repairs against a plain search over all edits, however conversations are split."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from vigilant.llm.conversation_repair import plan_repairs, repair_report, repaired_messages

SCHEMA = "conv_id long, turn long, role string, text string"
NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def faults_of(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not words else "duplicate" if (role, text) in seen
                      else "truncated" if words[-1] not in ".!?" else None)
        seen.add((role, text))
    return faults


def cheapest(rows):
    """Cost, initials and repaired lines of the best repair, by trying every edit."""
    faults = faults_of(rows)

    @cache
    def rest(i, state, inserts):
        found = [(0, "", ())] if i == len(rows) and state in ("", "a") else []

        def after(cost, name, line, following):
            if following:
                found.append((cost + following[0], name + following[1], line + following[2]))

        if inserts:
            role = "a" if state == "u" else "u"
            after(5, "I", (f"{NAMES[role]}:",), rest(i, role, inserts - 1))
        if i < len(rows):
            _, role, text = rows[i]
            after(2, "D", (), rest(i + 1, state, 2))
            if faults[i] not in ("blank", "duplicate"):
                more = 5 * (faults[i] == "truncated")
                if role[:1] in NEXT[state]:
                    after(more, "K", (f"{role}:{text}",), rest(i + 1, role[0], 2))
                given = "a" if state == "u" else "u"
                after(1 + more, "R", (f"{NAMES[given]}:{text}",), rest(i + 1, given, 2))
        return min(found, default=None)
    return rest(0, "", 2)


def expected(rows):
    rows = sorted(((t, r or " ", x or " ") for t, r, x in rows), key=lambda row: (row[0] is not None, row))
    cost, audit, lines = cheapest(rows)
    faults, turns = faults_of(rows), {t for t, _, _ in rows if t is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(p not in ("su", "ua", "au") for p in pairs), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up(seed: int, size: int):
    """Invented, deliberately broken conversations."""
    pick = random.Random(seed).choice
    rows = [(pick([None, *range(size), *range(size)]), pick(["user", "assistant", "user", "assistant", "system", None, "tool"]),
             pick(["Yes.", "No!", "Why?", "So. ", "cut off", "", " \n", None, f"Turn {i}."])) for i in range(size)]
    return rows + rows[:size // 5]


def report(spark, conversations, partitions):
    rows = [(conv, *row) for conv, rows in conversations.items() for row in rows]
    planned = plan_repairs(spark.createDataFrame(rows, SCHEMA), partitions)
    return {r.conv_id: tuple(r)[1:] for r in repair_report(planned).collect()}


def test_repairs_are_the_cheapest_and_first_in_the_alphabet(spark):
    conversations = {seed: made_up(seed, 1 + seed % 9) for seed in range(120)}
    assert report(spark, conversations, 5) == {conv: expected(rows) for conv, rows in conversations.items()}


def test_long_conversations_cover_many_partitions(spark):
    conversations = {None: made_up(1, 90), 7: made_up(2, 150), 8: [(i, "user", "") for i in range(60)] + [(60, "user", "Hi.")],
                     9: [(0, "user", "Hi."), *[(i, "tool", " ") for i in range(1, 80)]]}
    assert report(spark, conversations, 24) == {conv: expected(rows) for conv, rows in conversations.items()}


def test_repaired_messages_and_conversations_without_messages(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Hello."),
            (1, 3, "user", "More?"), (2, 0, "user", " ")]
    planned = plan_repairs(spark.createDataFrame(rows, SCHEMA), 3)
    left = [tuple(r) for r in repaired_messages(planned).orderBy("conv_id", "place").collect()]
    assert left == [(1, 0, "system", "Be kind.", "K"), (1, 1, "user", "Hi?", "K"), (1, 2, "assistant", "Hello.", "K")]
    named = spark.createDataFrame([(1, 0), (2, 0), (3, 0), (3, 1), (None, 0)], "conv_id long, gaps int")
    found = {r.conv_id: r for r in repair_report(planned, named).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert set(found) == {1, 2, 3, None}
    assert tuple(found[3])[1:] == tuple(found[None])[1:] == (0, 0, 0, 0, 0, 0, "", empty)
    assert (found[1].duplicate, found[1].cost, found[1].audit) == (1, 4, "KKDKD")
    assert (found[2].blank, found[2].audit, found[2].repaired_sha256) == (1, "D", empty)
    assert repair_report(plan_repairs(spark.createDataFrame([], SCHEMA))).count() == 0
