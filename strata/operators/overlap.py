"""How many distinct values two tables share, from sketches of a fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import col_of

# A sketch of 2**14 hashes has a standard error of 0.8% of the distinct values in both tables.
LOG_ENTRIES = 14


def _sketches(df: DataFrame, side: str, log_entries: int) -> DataFrame:
    """One row per column with the theta sketch of its non-null values."""
    def value(field: T.StructField):
        # Numbers compare whatever their width, and the sign keeps empty text from being skipped.
        text = col_of(field.name).cast("bigint" if isinstance(field.dataType, T.IntegralType) else field.dataType).cast("string")
        return F.concat(F.lit("="), text)

    fields = df.schema.fields
    row = df.agg(*[F.theta_sketch_agg(value(f), log_entries).alias(f"s{i}") for i, f in enumerate(fields)])
    pairs = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"s{i}").alias(side)) for i, f in enumerate(fields)]
    return row.select(F.inline(F.array(*pairs)))


def value_overlap(a: DataFrame, b: DataFrame, log_entries: int = LOG_ENTRIES) -> DataFrame:
    """Estimated distinct non-null values of each column in ``a``, in ``b`` and in both.

    Columns are matched by name; one that only one side has is left out.  Each table is
    read once, and a task sends one sketch per column, however often values repeat.
    """
    both = _sketches(a, "a", log_entries).join(_sketches(b, "b", log_entries), "column_name")
    return both.select(
        "column_name", *[F.theta_sketch_estimate(s).cast("double").alias(name) for s, name in (
            (F.col("a"), "distinct_a"), (F.col("b"), "distinct_b"), (F.theta_intersection("a", "b"), "distinct_shared"))])
