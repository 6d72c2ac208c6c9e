"""Conversations as training text with marked turns and a loss mask, in Spark expressions only.

A turn is ``### role: text</turn>`` and a line end.  Neighbouring turns of one role
share a turn, their texts parted by ``<next/>``.  In texts and roles a backslash is
doubled and every mark gets a single one after its first character, so no text can
pass for a mark and :func:`read_turns` gives back exactly what went in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE = "### ", "<next/>", "</turn>"
ROLE_END = ": "
#: Turn numbers that are formatted together.  A longer conversation comes in several parts.
PART_TURNS = 256

_RUNS = "array<struct<role:string,texts:array<string>>>"
_MASK = "struct<at:bigint,spans:array<struct<start:bigint,length:bigint>>>"


def _broken(mark: str) -> str:
    return f"{mark[0]}\\{mark[1:]}"


def escape(text: Column, *more: str) -> Column:
    """``text`` in which no mark stands, nor any of ``more``."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for mark in (OPEN, NEXT, CLOSE, *more):
        text = F.replace(text, F.lit(mark), F.lit(_broken(mark)))
    return text


def unescape(text: Column, *more: str) -> Column:
    """The text that :func:`escape` was given."""
    for mark in (OPEN, NEXT, CLOSE, *more):
        text = F.replace(text, F.lit(_broken(mark)), F.lit(mark))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def _merged(turns: Column) -> Column:
    """Runs of neighbouring turns with the same role: their role and their texts."""
    def add(runs: Column, turn: Column) -> Column:
        last = F.element_at(runs, -1)
        longer = F.struct(last["role"].alias("role"), F.array_append(last["texts"], turn["text"]).alias("texts"))
        new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
        same = (F.size(runs) > 0) & (F.try_element_at(runs, F.lit(-1))["role"] == turn["role"])
        return F.when(same, F.array_append(F.slice(runs, 1, F.size(runs) - 1), longer)).otherwise(F.array_append(runs, new))

    return F.aggregate(turns, F.array().cast(_RUNS), add)


def _pieces(runs: Column) -> Column:
    """Each text with the marks before and after it."""
    def of_run(run: Column) -> Column:
        head = F.concat(F.lit(OPEN), escape(run["role"], ROLE_END), F.lit(ROLE_END))
        return F.transform(run["texts"], lambda text, i: F.struct(
            F.when(i == 0, head).otherwise(F.lit(NEXT)).alias("before"),
            escape(text).alias("text"),
            F.when(i == F.size(run["texts"]) - 1, F.lit(f"{CLOSE}\n")).otherwise("").alias("after"),
            run["role"].alias("role"),
        ))

    return F.flatten(F.transform(runs, of_run))


def _mask(pieces: Column, learned: str) -> Column:
    """Start and length, in code points, of the texts whose role is ``learned``."""
    def add(mask: Column, piece: Column) -> Column:
        start = mask["at"] + F.length(piece["before"])
        length = F.length(piece["text"]).cast("long")
        span = F.struct(start.alias("start"), length.alias("length"))
        spans = F.when(piece["role"] == learned, F.array_append(mask["spans"], span)).otherwise(mask["spans"])
        return F.struct((start + length + F.length(piece["after"])).alias("at"), spans.alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(_MASK), add)["spans"]


def format_conversations(turns: DataFrame, learned: str = "assistant", part_turns: int = PART_TURNS) -> DataFrame:
    """conv_id, part, formatted text and loss mask of every conversation.

    Needs conv_id, turn, role and text; other columns are ignored.  Rows are taken by
    turn (nulls first), then role, then text; repeated rows stay.  Null roles and texts
    count as empty.  ``loss`` lists start (from 0) and length, in code points, of the
    texts to learn from, marks excluded.

    ``part`` counts spans of ``part_turns`` turn numbers (null for turns without one).
    Parts are formatted on their own, so a long conversation is spread over many tasks;
    its text is that of its parts in order.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    part = F.floor(F.col("turn") / part_turns).alias("part")
    collected = turns.groupBy("conv_id", part).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # An exploded row keeps the optimizer from copying each step into the next.
    pieces = collected.select("conv_id", "part", F.explode(F.array(_pieces(_merged(F.col("turns"))))).alias("pieces"))
    joined = F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"], p["after"])), "")
    return pieces.select("conv_id", "part", joined.alias("formatted"), _mask(F.col("pieces"), learned).alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) of every turn in a formatted text."""
    def of_run(run: Column) -> Column:
        inner = F.substring(run, len(OPEN) + 1, F.length(run))
        role = F.substring_index(inner, ROLE_END, 1)
        texts = F.split(F.substring(inner, F.length(role) + len(ROLE_END) + 1, F.length(inner)), NEXT)
        return F.transform(texts, lambda text: F.struct(unescape(role, ROLE_END).alias("role"), unescape(text).alias("text")))

    runs = F.split(formatted, f"{CLOSE}\n")
    return F.flatten(F.transform(F.slice(runs, 1, F.size(runs) - 1), of_run))


def read_learned(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask of a formatted text."""
    return F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))
