"""Conversations made to alternate between user and assistant with the cheapest edits."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from math import inf, isqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.ordered import runs

KEEP, REROLE, DELETE, INSERT = "KRDI"
#: What an edit costs; a truncated turn that stays costs CUT_COST more.
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_COST = 1

# States of a repaired conversation: nothing yet, after a system turn, after a user's, after an assistant's.
# FOLLOWING is the state after the next user or assistant turn, whichever has its turn.
FOLLOWING = (2, 2, 3, 2)
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
WRITTEN = {2: "user", 3: "assistant"}
INITIALS = "sua?"
SOUND, CUT, UNFIT = range(3)

Costs = tuple[float, ...]


def _with_inserts(best: list[tuple[float, str, int]]) -> list[tuple[float, str, int]]:
    """``best`` (cost, edits, state after) of each state, with inserted turns where these are cheaper.

    Of equal costs the edits that come first in ASCII order win.
    """
    for _ in FOLLOWING:
        best = [min(own, (COSTS[INSERT] + best[to][0], INSERT + best[to][1], best[to][2]))
                for own, to in zip(best, FOLLOWING)]
    return best


@lru_cache(maxsize=None)
def _before(after: Costs, row: int) -> tuple[Costs, tuple[str, ...], tuple[int, ...]]:
    """Costs of ending well from before a turn, by state, given those from after it.

    Also each state's best edits up to and including the turn's own, and the state
    after them.  Costs are relative to the least one, so few vectors occur.
    """
    fault, initial = divmod(row, len(INITIALS))
    cut = CUT_COST if fault == CUT else 0
    best = []
    for state, to in enumerate(FOLLOWING):
        options = [(COSTS[DELETE] + after[state], DELETE, state)]
        if fault != UNFIT:
            options.append((COSTS[REROLE] + cut + after[to], REROLE, to))
            kept = KEPT.get((state, INITIALS[initial]))
            if kept is not None:
                options.append((COSTS[KEEP] + cut + after[kept], KEEP, kept))
        best.append(min(options))
    costs, edits, states = zip(*_with_inserts(best))
    return tuple(c - min(costs) for c in costs), edits, states


_END = _with_inserts([(0, "", 0), (inf, "", 1), (inf, "", 2), (0, "", 3)])


@lru_cache(maxsize=None)
def _written(edits: str, state: int) -> tuple[tuple[str, str | None], ...]:
    """Each of ``edits`` with the role it writes, if any."""
    out = []
    for edit in edits:
        if edit in (INSERT, REROLE):
            state = FOLLOWING[state]
            out.append((edit, WRITTEN[state]))
        else:
            out.append((edit, None))
    return tuple(out)


def cheapest_edits(turns: bytes) -> Iterator[tuple[tuple[str, str | None], ...]]:
    """For each turn its edits, inserted turns first, with the roles they write; then what is inserted at the end.

    A turn is its fault times four plus the place of its role's initial in INITIALS.
    Costs are first found backwards and kept only at every square root of the length;
    each block's are found again while the edits are read off forwards.  Of equally
    cheap edits those whose initials come first in ASCII order are taken.
    """
    block = isqrt(len(turns)) + 1
    after: Costs = tuple(cost for cost, _, _ in _END)
    kept = {}
    for i in range(len(turns) - 1, -1, -1):
        if (i + 1) % block == 0 or i + 1 == len(turns):
            kept[i // block] = after
        after = _before(after, turns[i])[0]
    state = 0
    for start in range(0, len(turns), block):
        after, steps = kept[start // block], []
        for row in reversed(turns[start : start + block]):
            steps.append(_before(after, row))
            after = steps[-1][0]
        for _, edits, states in reversed(steps):
            yield _written(edits[state], state)
            state = states[state]
    yield _written(_END[state][1], state)


def _fault(role: Column, text: Column) -> Column:
    """The first fault of a turn, or null."""
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    return (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(again, "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation ``(system)? (user assistant)+``, or empty.

    Needs conv_id, turn, role and text; other columns are ignored.  A conversation's
    rows are taken by turn (nulls first), then role, then text.  Null roles and texts
    count as empty.  Roles are told by their initial.  A blank turn, or one whose role
    and text came before, is deleted; a truncated one may stay at a cost.

    Returns one row per edit: conv_id, step (from 0), edit (K kept, R role changed,
    D deleted, I inserted with an empty text), cost, and the role and text after it
    (as delivered, where deleted).  The repaired conversation is what is left without D.
    What was delivered is told by turn, old_role, fault, gap (turns missing before this
    one) and misplaced (its role can't follow the one before); inserted turns have none.

    Rows of a conversation stand together in one partition, in order.  A conversation
    passes its task as a stream: held are one batch of rows and a byte per turn.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    place = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    initial = F.left("role", F.lit(1))
    pair = F.concat(F.lag(initial).over(place), initial)
    missing = F.greatest(F.col("turn") - F.lag("turn").over(place) - 1, F.lit(0))
    read = rows.repartition("conv_id").withColumn("fault", _fault(F.col("role"), F.col("text"))).select(
        "conv_id", F.row_number().over(place).alias("place"), "turn", "role", "text", "fault",
        F.coalesce(missing, F.lit(0)).cast("long").alias("gap"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("misplaced"),
    )
    fault = F.when(F.col("fault").isNull(), SOUND).when(F.col("fault") == "truncated", CUT).otherwise(UNFIT)
    known = F.expr(f"locate(left(role, 1), '{INITIALS[:-1]}')")
    code = fault * len(INITIALS) + F.when((known > 0) & (initial != ""), known - 1).otherwise(len(INITIALS) - 1)
    # Any edit depends on all turns, so a conversation comes twice: as codes, then with its texts.
    carried = read.columns[2:]
    nothing = [F.lit(None).cast(read.schema[c].dataType).alias(c) for c in carried]
    twice = F.array(F.struct(code.cast("int").alias("code"), *nothing), F.struct(F.lit(None).cast("int").alias("code"), *carried))
    ordered = read.select("conv_id", "place", F.posexplode(twice).alias("pass", "r")).sortWithinPartitions("conv_id", "pass", "place")
    edits = ordered.select("conv_id", "r.*").mapInArrow(
        _edited, "conv_id long, step long, edit string, new_role string, turn long, role string, text string, "
                 "fault string, gap long, misplaced boolean")
    stays = (F.col("edit") != DELETE) & (F.col("fault") == "truncated")
    cost = F.create_map(*[F.lit(x) for pair in COSTS.items() for x in pair])[F.col("edit")]
    return edits.select(
        "conv_id", "step", "edit", (cost + F.when(stays, CUT_COST).otherwise(0)).cast("long").alias("cost"),
        F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        "turn", F.col("role").alias("old_role"), "fault", "gap", "misplaced",
    )


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of conversations, each of which comes as the codes of its turns, then as its turns."""
    conversation, codes, plan, step = None, bytearray(), None, 0
    out: list[tuple] = []  # conv_id, step, edit, role it writes, row of the batch

    def add(edits: tuple[tuple[str, str | None], ...], row: int) -> None:
        nonlocal step
        for edit, role in edits:
            out.append((conversation, step, edit, role, None if edit == INSERT else row))
            step += 1

    for batch in batches:
        for conv_id, start, stop in runs(batch.column("conv_id")):
            if conv_id != conversation:
                if plan:
                    add(next(plan), -1)
                conversation, codes, plan, step = conv_id, bytearray(), None, 0
            read = batch.column("code")[start:stop].drop_null()
            codes += read.cast(pa.uint8()).to_numpy().tobytes()
            for row in range(start + len(read), stop):
                plan = plan or cheapest_edits(bytes(codes))
                add(next(plan), row)
        if out:
            yield _rows(batch, out)
            out.clear()
    if plan:
        add(next(plan), -1)
        if out:
            yield _rows(batch, out)


def _rows(batch: pa.RecordBatch, out: list[tuple]) -> pa.RecordBatch:
    conversations, steps, edits, roles, rows = zip(*out)
    delivered = batch.drop_columns(["conv_id", "code"]).take(pa.array(rows, pa.int64()))
    made = {"conv_id": pa.array(conversations, pa.int64()), "step": pa.array(steps, pa.int64()),
            "edit": pa.array(edits), "new_role": pa.array(roles, pa.string())}
    return pa.RecordBatch.from_arrays([*made.values(), *delivered.columns], names=[*made, *delivered.schema.names])
