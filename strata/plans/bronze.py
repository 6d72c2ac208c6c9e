"""Bronze layer: delivery batches combined as delivered.

Bronze keeps every delivered row with its values unchanged: nothing is
de-duplicated, trimmed or cleaned.  Each batch lands in its own partition of
the bronze table (see :mod:`strata.sources.tables`), which makes a full
reload, an append and a rerun after a failure all safe.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.combine import union_strict, upsert_by_key
from strata.sources.batches import batch_id_of, scan_batches, scan_parquet
from strata.sources.tables import (
    BATCH_COLUMN,
    append_batches,
    current_version,
    loaded_batches,
    physical_table,
    replace_batches,
    rewrite_batches,
    withdraw_batches,
)


def _batch_ids(paths: list[str]) -> list[str]:
    ids = [batch_id_of(p) for p in paths]
    if len(set(ids)) != len(ids):
        raise ValueError(f"batch names repeat: {ids}")
    return ids


def load_bronze(spark: SparkSession, batch_paths: list[str], table: str, *,
                watch: Callable[[str, DataFrame], DataFrame] | None = None, format: str = "parquet") -> DataFrame:
    """Replace bronze table ``table`` with the given delivery batches.

    Each batch is read with its own stored schema; the column-name sets must
    agree (types may widen, e.g. INT to BIGINT) or ``ValueError`` names the
    offending columns before anything is written.  Columns follow the first
    batch's order.  A failed write leaves the previous table as it was, and a
    rerun replaces rather than adds rows.  ``watch`` gets each batch's id and rows and
    returns the rows, perhaps observed, to write.  Returns the table as read back.
    """
    frames = scan_batches(spark, batch_paths)
    combined = union_strict(*frames)
    batches = dict(zip(_batch_ids(batch_paths), frames))
    if watch:
        batches = {b: watch(b, df.select(*combined.columns)) for b, df in batches.items()}
    return replace_batches(spark, table, batches, combined, format=format)


def _check_fits(table: str, held: DataFrame, new: DataFrame) -> None:
    """Refuse a batch whose columns differ from the table's or hold a type that the table's cannot."""
    wider = [f.name for f in union_strict(held, new).schema if f.dataType != held.schema[f.name].dataType]
    if wider:
        raise ValueError(f"the batch has wider types than {table} in columns: {', '.join(wider)}")


def append_bronze(spark: SparkSession, batch_path: str, table: str, *,
                  format: str = "parquet") -> DataFrame:
    """Append one delivery batch to bronze without rewriting earlier batches.

    The batch's columns are checked against the table first, and a type that the
    table's cannot hold is refused, so no value changes.  A batch that is
    already loaded adds nothing, also where an upsert has since replaced its
    rows; an append that was stopped half-way is redone in full by a rerun.
    """
    return append_rows(spark, batch_id_of(batch_path), scan_parquet(spark, batch_path), table, format=format)


def append_rows(spark: SparkSession, batch_id: str, new: DataFrame, table: str, *, format: str = "parquet") -> DataFrame:
    """:func:`append_bronze` for a delivery whose rows were read, and perhaps changed, by the caller."""
    if current_version(spark, table) is not None:
        _check_fits(table, spark.read.table(table), new)
        if batch_id in loaded_batches(spark, table):
            return spark.read.table(table)
    return append_batches(spark, table, {batch_id: new}, format=format)


def upsert_bronze(spark: SparkSession, batch_path: str, table: str, key: str = "id", *,
                  format: str = "parquet") -> DataFrame:
    """Merge a newer batch into bronze by ``key``.

    Every row of the newer batch is kept, and earlier rows survive only for
    keys the newer batch lacks; null keys never match.  Only batches that hold a
    key of the newer one are rewritten.  The result is a new version of the
    table, so a failure leaves the old one; merging the same batch again gives
    the same rows.
    """
    new = scan_parquet(spark, batch_path)
    batch_id = batch_id_of(batch_path)
    _check_fits(table, spark.read.table(table), new)
    current = physical_table(spark, table)
    keys = new.select(key).distinct()
    touched = {r[0] for r in current.join(keys, key, "left_semi").select(BATCH_COLUMN).distinct().collect()} | {batch_id}
    merged = upsert_by_key(
        current.where(F.col(BATCH_COLUMN).isin(*touched)),
        new.withColumn(BATCH_COLUMN, F.lit(batch_id)).select(*current.columns), key
    )
    return rewrite_batches(merged, table, touched, format=format)


def withdraw_delivery(spark: SparkSession, batch_path: str, bronze_table: str, silver_table: str) -> DataFrame:
    """Take a faulty delivery out of bronze and silver; returns silver.

    Rows leave by the batch they came with, so equal rows of other batches stay.
    Each table changes in one catalog update and an absent batch is fine, so a
    stopped withdrawal is simply rerun.  The batch can be appended again.
    """
    for table in (bronze_table, silver_table):
        withdraw_batches(spark, table, [batch_id_of(batch_path)])
    return spark.read.table(silver_table)
