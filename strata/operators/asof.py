"""As-of joins: what was in force at the time of a row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_force_at(rows: DataFrame, asks: Column, key: str = "id", at: str = "arrived_at", tie: str = "arrival_id") -> DataFrame:
    """The rows for which ``asks`` is true, each with the last other row of its ``key`` in ``held``.

    The last one is that with the greatest ``at`` not after the asking row's, then the
    greatest ``tie``; ``held`` is null where there is none.  Null keys have nothing in
    force.  Other columns pass through.

    Instead of a join on a range of times, each hour of a key is put in order on its
    own and starts with what the hours before it left, so a key with very many rows is
    spread over many tasks.
    """
    columns = rows.columns
    # At the same time, rows that ask come after those that answer.
    place = F.struct(F.col(at).alias("at"), asks.alias("asks"), F.col(tie).alias("tie"))
    row = F.struct(*columns)
    placed = rows.select(F.col(key).alias("k"), F.date_trunc("hour", at).alias("hour"), place.alias("place"), row.alias("row"))
    answer = F.when(~F.col("place.asks"), F.col("row"))
    answers = placed.where("k is not null and not place.asks").groupBy("k", "hour").agg(F.max_by("row", "place").alias("last"))
    asked = placed.where("place.asks").select("k", "hour").distinct()
    hours = Window.partitionBy("k").orderBy("hour")
    earlier = hours.rowsBetween(Window.unboundedPreceding, -1)
    before = asked.join(answers, ["k", "hour"], "full").select("k", "hour", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    in_hour = Window.partitionBy("k", "hour").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = placed.withColumn("within", F.last(answer, ignorenulls=True).over(in_hour)).where("place.asks")
    joined = within.join(before, ["k", "hour"], "left")
    held = F.when(F.col("k").isNotNull(), F.coalesce("within", "before"))
    return joined.select("row.*", held.alias("held"))


def differing(columns: Sequence[str], other: str) -> Column:
    """Names of the ``columns`` whose values differ from those in struct ``other``, nulls equal; null without ``other``."""
    names = [F.when(~F.col(c).eqNullSafe(F.col(f"{other}.{c}")), F.lit(c)) for c in columns]
    return F.when(F.col(other).isNotNull(), F.array_compact(F.array(*names)))
