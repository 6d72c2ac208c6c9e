"""Equal-chance samples of every group, the same whatever the order and storage of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import col_of
from strata.sources.storage import stored

_DRAWS = "struct<last:double,all:array<double>>"


def _uniform(*parts: Column) -> Column:
    """A number between 0 and 1, neither included, fixed by ``parts``."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12).cast("double") + 0.5) / float(2**52)


def _least_draws(copies: Column, digest: Column, seed: int, rows: int) -> Column:
    """The least of ``copies`` independent uniform numbers, in order, at most ``rows`` of them.

    After the i-th least, the next is the least of those left, which are uniform above it.
    """
    def draw(state: Column, i: Column) -> Column:
        left = copies - i + 1
        least = -F.expm1(F.log1p(-_uniform(digest, i, F.lit(seed))) / left)
        new = state["last"] + (1 - state["last"]) * least
        return F.struct(new.alias("last"), F.array_append(state["all"], new).alias("all"))

    start = F.struct(F.lit(0.0).alias("last"), F.array().alias("all")).cast(_DRAWS)
    return F.aggregate(F.sequence(F.lit(1).cast("long"), F.least(copies, F.lit(rows))), start, draw)["all"]


def sample_per_group(df: DataFrame, group: str, rows: int, seed: int) -> DataFrame:
    """``rows`` rows of each value of column ``group`` (null is one), or all where it has fewer.

    Each row draws a number and the least ones win, so all have the same chance, exact
    copies each their own.  Draws depend on the row's values and ``seed`` alone.

    Copies are counted first and draw together, so a row with very many copies costs as
    much as one with ``rows``.  Draws are then counted by powers of two, which gives each
    group a limit that at least ``rows`` draws and about twice as many at most stay below.
    Only those are brought together.  The table is read twice.
    """
    digest = F.sha2(F.to_json(F.struct(*[col_of(c) for c in df.columns])), 256)
    counted = df.select(col_of(group).alias("g"), digest.alias("digest")).groupBy("g", "digest").agg(F.count(F.lit(1)).alias("copies"))
    draws = stored(counted.select("g", "digest", F.explode(_least_draws(F.col("copies"), F.col("digest"), seed, rows)).alias("draw")), "draws")
    halvings = F.floor(-F.log2("draw"))
    levels = draws.groupBy("g", halvings.alias("level")).agg(F.count(F.lit(1)).alias("n"))
    # A group has about a hundred levels at most.  The highest with enough draws at or above it is its limit.
    by_level = F.reverse(F.sort_array(F.collect_list(F.struct("level", "n"))))
    limits = levels.groupBy("g").agg(by_level.alias("levels")).select("g", F.aggregate(
        "levels", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("level")),
        lambda s, x: F.when(s["n"] >= rows, s).otherwise(F.struct((s["n"] + x["n"]).alias("n"), x["level"].alias("level"))))["level"].alias("limit"))
    low = draws.alias("d").join(limits.alias("l"), F.col("d.g").eqNullSafe(F.col("l.g"))).where(halvings >= F.col("limit"))
    won = F.slice(F.sort_array(F.collect_list(F.struct("draw", "digest"))), 1, rows)
    drawn = low.groupBy("d.g").agg(won.alias("won")).select(F.explode("won.digest").alias("digest")).groupBy("digest").agg(F.count(F.lit(1)).alias("times"))
    # Rows with the same digest are equal, so any one of them stands for its copies.
    found = df.select(digest.alias("digest"), F.struct(*[col_of(c) for c in df.columns]).alias("row")).join(drawn, "digest")
    one = found.groupBy("digest").agg(F.first("row").alias("row"), F.first("times").alias("times"))
    return one.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "times"))).select("row.*")
