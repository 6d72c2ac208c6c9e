"""Repaired conversations against a search over all edits.  The chat turns are made up for the test."""

import heapq
import random

import pytest

from strata.llm.repair import cheapest_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, step string, fault string"
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def cheapest(turns):
    """Least (cost, initials of the edits) by Dijkstra's search; turns are (fault, initial)."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, edits, i, last = heapq.heappop(queue)
        if i == len(turns) and last in ("", "a"):
            return cost, edits
        if (i, last) in seen:
            continue
        seen.add((i, last))
        written = "a" if last == "u" else "u"
        steps = [(2, "I", i, written)]
        if i < len(turns):
            fault, initial = turns[i]
            steps.append((3, "D", i + 1, last))
            if fault != 2:
                steps.append((2 + fault, "R", i + 1, written))
                if initial in FOLLOWS[last]:
                    steps.append((fault, "K", i + 1, initial))
        for more, edit, j, now in steps:
            heapq.heappush(queue, (cost + more, edits + edit, j, now))


@pytest.mark.parametrize("length", [0, 1, 2, 3, 5, 8, 30])
def test_edits_match_a_search(length):
    rng = random.Random(length)
    for _ in range(200):
        turns = [(rng.choice([0, 0, 0, 1, 2]), rng.choice("sua?" + "ua" * 2)) for _ in range(length)]
        codes = bytes(fault * 4 + "sua?".index(initial) for fault, initial in turns)
        edits = "".join(edit for found in cheapest_edits(codes) for edit, _ in found)
        assert edits == cheapest(turns)[1]


def repaired(spark, rows):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    out = {}
    for r in repair_conversations(table).collect():
        out.setdefault(r.conv_id, []).append(r)
    return {c: sorted(edits, key=lambda r: r.step) for c, edits in out.items()}


def test_faults_and_repaired_turns(spark):
    found = repaired(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 1, "user", "Hello!"), (1, 4, "assistant", "Hi, I am"),
        (1, 5, "assistant", " \n"), (2, None, None, "Well?"), (2, 3, "user", None), (3, 7, "assistant", "Yes."),
    ])
    assert [(r.edit, r.role, r.text, r.fault, r.gap, r.misplaced) for r in found[1]] == [
        ("K", "system", "Be kind.", None, 0, False), ("K", "user", "Hello!", None, 0, False),
        ("D", "user", "Hello!", "duplicate", 0, True), ("K", "assistant", "Hi, I am", "truncated", 2, False),
        ("D", "assistant", " \n", "blank", 0, True)]
    assert sum(r.cost for r in found[1]) == 7
    assert [(r.edit, r.fault) for r in found[2]] == [("D", None), ("D", "blank")]
    assert [(r.edit, r.role, r.text, r.turn) for r in found[3]] == [("I", "user", "", None), ("K", "assistant", "Yes.", 7)]


def test_a_conversation_longer_than_a_batch(spark):
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = [(c, t, ["user", "assistant"][t % 2], f"Turn {t}.") for c in (1, 2) for t in range(100) if (c, t) != (2, 50)]
        found = repaired(spark, rows)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert [r.edit for r in found[1]] == ["K"] * 100
    assert sum(r.cost for r in found[2]) == 2 and [r.turn for r in found[2] if r.gap] == [51]
    assert [r.step for r in found[2]] == list(range(100))


def test_empty_table(spark):
    assert repaired(spark, []) == {}
