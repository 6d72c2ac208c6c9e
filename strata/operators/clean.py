"""Silver cleaning: dates to ISO text, missing values to sentinels."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.functions.dates import with_parsed_date
from strata.functions.text import (
    MISSING_SENTINEL,
    NO_DATE_SENTINEL,
    col_of,
    fill_value,
    fillable,
)


def fill_missing(df: DataFrame, columns: list[str] | None = None,
                 sentinel: str = MISSING_SENTINEL) -> DataFrame:
    """Replace null, empty or ASCII-space-only values with ``sentinel``.

    Filled columns become text (integers as plain digits, other values
    untrimmed), so the schema is the same whatever the ANSI setting.  Names and
    order are kept; ``columns`` limits the fill, and nested or binary columns
    pass through.  One projection, no shuffle.  Filling twice equals filling once.
    """
    targets = set(df.columns) if columns is None else set(columns)
    out = []
    for field in df.schema.fields:
        if field.name in targets and fillable(field.dataType):
            out.append(fill_value(field.name, field.dataType, sentinel).alias(field.name))
        else:
            out.append(col_of(field.name))
    return df.select(*out)


def clean_silver(df: DataFrame, date_columns: tuple[str, ...] = ("date_added",),
                 keep: tuple[str, ...] = (),
                 missing_sentinel: str = MISSING_SENTINEL,
                 date_sentinel: str = NO_DATE_SENTINEL) -> DataFrame:
    """Silver rules: each date column becomes ``yyyy-MM-dd`` or ``date_sentinel``;
    every other column is filled with ``missing_sentinel`` (see :func:`fill_missing`).

    Columns in ``keep`` pass through unchanged.  No row is dropped and no
    column is added, so the row count equals the input's.
    """
    for c in date_columns:
        df = with_parsed_date(df, c, c, as_text=True, sentinel=date_sentinel)
    others = [c for c in df.columns if c not in date_columns and c not in keep]
    return fill_missing(df, others, missing_sentinel)
