"""Combining delivery batches: checked unions, outer merges and upserts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import col_of


def _compatible(a: T.DataType, b: T.DataType) -> bool:
    """Equal types, or two numeric types that widen to a common one."""
    if a == b:
        return True
    return isinstance(a, T.NumericType) and isinstance(b, T.NumericType)


def schema_mismatches(first: T.StructType, second: T.StructType) -> list[tuple]:
    """Columns in only one schema, or in both with types that cannot widen.

    Names compare exactly (case and surrounding spaces matter).  Each item is
    ``(column_name, in_first, in_second, first_type, second_type)`` with the
    lower-case Spark SQL type names, None where a side lacks the column.
    Order: the first schema's columns, then the second's own.
    """
    a = {f.name: f.dataType for f in first.fields}
    b = {f.name: f.dataType for f in second.fields}
    names = [f.name for f in first.fields] + [f.name for f in second.fields if f.name not in a]
    out = []
    for name in names:
        ta, tb = a.get(name), b.get(name)
        if ta is not None and tb is not None and _compatible(ta, tb):
            continue
        out.append((
            name, ta is not None, tb is not None,
            ta.simpleString().lower() if ta is not None else None,
            tb.simpleString().lower() if tb is not None else None,
        ))
    return out


MISMATCH_SCHEMA = (
    "column_name string, in_first boolean, in_second boolean, "
    "first_type string, second_type string"
)


def schema_mismatch_frame(spark: SparkSession, first: T.StructType, second: T.StructType) -> DataFrame:
    """:func:`schema_mismatches` as a DataFrame (built from schemas only, no data read)."""
    return spark.createDataFrame(schema_mismatches(first, second), MISMATCH_SCHEMA)


def check_union(frames: list[DataFrame] | tuple[DataFrame, ...]) -> None:
    """Raise ``ValueError`` naming the columns unless all frames can be unioned by name."""
    first = frames[0]
    for i, other in enumerate(frames[1:], start=2):
        bad = schema_mismatches(first.schema, other.schema)
        if bad:
            detail = ", ".join(
                f"{name} ({t1 or 'absent'} vs {t2 or 'absent'})" for name, _, _, t1, t2 in bad
            )
            raise ValueError(f"batch 1 and batch {i} do not match on columns: {detail}")


def union_strict(*frames: DataFrame) -> DataFrame:
    """Union by column name after checking that the batches agree.

    Column-name sets must be equal (case-sensitive, order ignored) and types
    equal or numeric (which widen, e.g. INT to BIGINT).  Keeps every row,
    duplicates included, in the first frame's column order.  The check reads
    schemas only; the union itself is a narrow ``Union`` with no shuffle.
    """
    if not frames:
        raise ValueError("union_strict needs at least one frame")
    check_union(frames)
    return reduce(lambda x, y: x.unionByName(y), frames)


def merge_outer(left: DataFrame, right: DataFrame, key: str = "id",
                suffixes: tuple[str, str] = ("_left", "_right")) -> DataFrame:
    """Full outer equi-join on ``key`` with each side's other columns suffixed.

    Matching ids pair up (m left and n right rows give m*n rows), unmatched
    rows of either side keep nulls for the other side, and null keys never
    match.  Right columns follow the left's order for shared names.

    The join is planned as inner + two anti joins rather than one full outer
    join: adaptive execution can split a skewed key (one title holding a large
    share of rows) for inner and anti joins, but not for a full outer join.
    The anti joins test against distinct keys, which the partial aggregation
    collapses before the shuffle.
    """
    left_cols = [c for c in left.columns if c != key]
    right_cols = [c for c in left_cols if c in right.columns]
    right_cols += [c for c in right.columns if c != key and c not in left_cols]
    lsuf, rsuf = suffixes
    lhs = left.select(col_of(key).alias(key), *[col_of(c).alias(c + lsuf) for c in left_cols])
    rhs = right.select(col_of(key).alias(key), *[col_of(c).alias(c + rsuf) for c in right_cols])
    both = lhs.join(rhs, on=key, how="inner")
    left_only = lhs.join(rhs.select(key).distinct(), on=key, how="left_anti")
    right_only = rhs.join(lhs.select(key).distinct(), on=key, how="left_anti")
    return (
        both.unionByName(left_only, allowMissingColumns=True)
        .unionByName(right_only, allowMissingColumns=True)
        .select(key, *[c + lsuf for c in left_cols], *[c + rsuf for c in right_cols])
    )


def upsert_by_key(current: DataFrame, newer: DataFrame, key: str = "id") -> DataFrame:
    """Every row of ``newer`` plus the rows of ``current`` whose key it lacks.

    An id present in ``newer`` keeps exactly ``newer``'s rows for it.  Null
    keys never match, so such rows of ``current`` stay.  Columns follow
    ``current``'s names, order and types.
    """
    check_union([current, newer])
    kept = current.join(newer.select(col_of(key).alias(key)).distinct(), on=key, how="left_anti")
    kept = kept.select(*current.columns)
    return kept.unionByName(newer.select(*current.columns))


def rows_in_both(first: DataFrame, second: DataFrame, key: str = "id") -> DataFrame:
    """Per key present in both frames: its row count on each side.

    One shuffle: both sides are tagged and aggregated together, with partial
    aggregation before the exchange, so a hot key costs one row per task.
    """
    tagged = first.select(col_of(key).alias(key), F.lit(1).alias("a"), F.lit(0).alias("b")).unionByName(
        second.select(col_of(key).alias(key), F.lit(0).alias("a"), F.lit(1).alias("b"))
    )
    counts = tagged.groupBy(key).agg(
        F.sum("a").cast("bigint").alias("rows_a"), F.sum("b").cast("bigint").alias("rows_b")
    )
    return counts.where((F.col("rows_a") > 0) & (F.col("rows_b") > 0) & F.col(key).isNotNull())
