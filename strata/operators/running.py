"""Running maxima over an ordered key, computed without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Key values in a range; a unique whole-number key has at most as many rows there.
ROWS_PER_RANGE = 2_000_000
# Ranges of ranges of ranges: so many steps bring all 64-bit keys down to a few.
LEVELS = 3


def highest_before(df: DataFrame, key: str, value: str, rows_per_range: int = ROWS_PER_RANGE,
                   levels: int = LEVELS) -> DataFrame:
    """``df`` with _seen, the greatest ``value`` at smaller ``key`` values (null at the first).

    ``key`` is a unique whole number.  Each range of keys is ordered in a task of its
    own, and what stands before a range is found from the ranges' maxima in the same
    way, so neither many rows nor sparse keys overload a task.
    """
    earlier = Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    if levels == 0:
        return df.withColumn("_seen", F.max(value).over(earlier))
    name = f"_range{levels}"
    # Rounded down also below zero, where div alone rounds up.
    ranged = df.withColumn(name, F.expr(f"(`{key}` - pmod(`{key}`, {rows_per_range})) div {rows_per_range}"))
    maxima = ranged.groupBy(name).agg(F.max(value).alias("_highest"))
    before = highest_before(maxima, name, "_highest", rows_per_range, levels - 1)
    within = Window.partitionBy(name).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumn("_inside", F.max(value).over(within))
    joined = inside.join(before.select(name, F.col("_seen").alias("_before")), name)
    return joined.select(*df.columns, F.greatest("_inside", "_before").alias("_seen"))


def flag_late(df: DataFrame, order_column: str = "arrival_id", time_column: str = "arrived_at",
              threshold_us: int = 3_600_000_000, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``df`` with ``late``: whether a row is one of :func:`late_rows`."""
    timed = df.withColumn("_us", F.unix_micros(F.col(time_column)))
    seen = highest_before(timed, order_column, "_us", rows_per_range)
    late = F.coalesce(F.col("_seen") - F.col("_us") > threshold_us, F.lit(False))
    return seen.withColumn("late", late).select(*df.columns, "late")


def late_rows(df: DataFrame, order_column: str = "arrival_id", time_column: str = "arrived_at",
              threshold_us: int = 3_600_000_000, rows_per_range: int = ROWS_PER_RANGE,
              label_column: str = "file_name") -> DataFrame:
    """Rows whose time is more than ``threshold_us`` before the latest time seen earlier.

    "Earlier" means a smaller ``order_column`` (unique).  Returns ``order_column``,
    ``label_column``, ``time_column`` and ``lag_us`` (latest earlier time minus
    this row's time, in microseconds) for each late row.
    """
    picked = df.select(order_column, label_column, time_column,
                       F.unix_micros(F.col(time_column)).alias("_us"))
    lag = (F.col("_seen") - F.col("_us")).alias("lag_us")
    seen = highest_before(picked, order_column, "_us", rows_per_range)
    return seen.select(order_column, label_column, time_column, lag).where(F.col("lag_us") > threshold_us)
