"""Silver layer: bronze rows cleaned by the silver rules.

``date_added`` becomes ``yyyy-MM-dd`` text or ``noIns``; every other column
becomes text with ``notIns`` for missing values.  Silver keeps bronze's batch
partitions, so it can be rebuilt in full or brought up to date by cleaning
only the bronze batches it does not hold yet.  The cleaning is one projection
(no shuffle, no Python worker) and each batch is read with partition pruning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import MISSING_SENTINEL, NO_DATE_SENTINEL
from strata.operators.clean import clean_silver
from strata.plans.bronze import load_bronze
from strata.sources.tables import (
    BATCH_COLUMN,
    batch_folders,
    batch_sources,
    change_batches,
    overwrite_table,
    physical_table,
    record_run,
    replace_batches,
)

DATE_COLUMNS = ("date_added",)


def silver_rows(bronze: DataFrame, date_columns: tuple[str, ...] = DATE_COLUMNS) -> DataFrame:
    """The silver form of bronze rows (no write); see :func:`strata.operators.clean.clean_silver`."""
    keep = (BATCH_COLUMN,) if BATCH_COLUMN in bronze.columns else ()
    return clean_silver(bronze, date_columns, keep, MISSING_SENTINEL, NO_DATE_SENTINEL)


def _cleaned_batch(bronze_physical: DataFrame, batch_id: str,
                   date_columns: tuple[str, ...]) -> DataFrame:
    rows = bronze_physical.where(F.col(BATCH_COLUMN) == F.lit(batch_id)).drop(BATCH_COLUMN)
    return silver_rows(rows, date_columns)


def build_silver(spark: SparkSession, bronze_table: str, silver_table: str, *,
                 date_columns: tuple[str, ...] = DATE_COLUMNS,
                 watch: Callable[[str, DataFrame], DataFrame] | None = None, format: str = "parquet") -> DataFrame:
    """Rebuild ``silver_table`` from ``bronze_table`` and return it as read back.

    The previous silver table stays intact if the rebuild fails.  ``watch`` gets the id
    and cleaned rows of each batch and returns the rows, perhaps observed, to write.
    """
    folders = batch_folders(spark, bronze_table)
    if not folders:
        return overwrite_table(silver_rows(spark.read.table(bronze_table), date_columns), silver_table, format=format)
    bronze = physical_table(spark, bronze_table)
    cleaned = {b: _cleaned_batch(bronze, b, date_columns) for b in folders}
    if watch:
        cleaned = {b: watch(b, rows) for b, rows in cleaned.items()}
    schema_of = silver_rows(bronze.drop(BATCH_COLUMN), date_columns)
    return replace_batches(spark, silver_table, cleaned, schema_of, sources=folders, format=format)


def refresh_silver(spark: SparkSession, bronze_table: str, silver_table: str, *,
                   date_columns: tuple[str, ...] = DATE_COLUMNS, format: str = "parquet") -> DataFrame:
    """Bring silver up to date with bronze.

    Silver records from which folder of bronze each batch was cleaned.  Only batches
    that are new, or that an upsert or a reload has rewritten since, are read and
    cleaned; batches withdrawn from bronze leave silver too.  The change is one catalog
    update, so a stopped refresh is simply rerun.  Where columns differ, or a table was
    not written by batch, silver is rebuilt.
    """
    held, made = batch_folders(spark, bronze_table), batch_sources(spark, silver_table)
    if not held or not made or set(spark.read.table(bronze_table).columns) != set(spark.read.table(silver_table).columns):
        return build_silver(spark, bronze_table, silver_table, date_columns=date_columns, format=format)
    changed = {b: folder for b, folder in held.items() if made.get(b) != folder}
    if changed or made.keys() - held.keys():
        bronze = physical_table(spark, bronze_table)
        cleaned = {b: _cleaned_batch(bronze, b, date_columns) for b in changed}
        change_batches(spark, silver_table, cleaned, made.keys() - held.keys(), sources=changed, format=format)
    return spark.read.table(silver_table)


def bronze_to_silver(spark: SparkSession, batch_paths: list[str], bronze_table: str,
                     silver_table: str, *, run: str | None = None, format: str = "parquet") -> DataFrame:
    """Delivery batches to bronze to silver in one rerunnable call.

    If the batches fail the column check nothing is written.  Both tables are
    replaced on every run; the silver table is returned as read back.  Under the name
    ``run``, if given, both can be restored later (:func:`strata.sources.tables.restore_run`).
    """
    load_bronze(spark, batch_paths, bronze_table, format=format)
    rows = build_silver(spark, bronze_table, silver_table, format=format)
    if run is not None:
        record_run(spark, run, [bronze_table, silver_table])
    return rows
