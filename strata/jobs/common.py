"""Shared pieces of the catalogue jobs.

A job takes a Spark session and a folder holding the delivered tables
(``title_batch_a.parquet``, ``title_batch_b.parquet``, ``title_batch_drift.parquet``,
``title_arrivals.parquet``, ``layer_plan.parquet``, ``country_codes.parquet``) and returns a DataFrame.
Jobs that write tables take the name of a project to keep them in; a rerun replaces
the tables of the run before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.combine import union_strict
from strata.plans.layout import create_layer, table_name
from strata.plans.silver import silver_rows
from strata.sources.batches import scan_parquet, table_path

BATCH_A = "title_batch_a"
BATCH_B = "title_batch_b"
BATCH_DRIFT = "title_batch_drift"
ARRIVALS = "title_arrivals"
LAYER_PLAN = "layer_plan"
COUNTRY_CODES = "country_codes"

# Project of the scheduled jobs.  Jobs that show one step of a load use one of their own.
PROJECT = "title_catalogue"

# Columns whose values the profiling reports list: the date, the release year, the type and the rating.
PROFILED_COLUMNS = ["date_added", "release_year", "type", "rating"]


def path_of(data_dir: str, name: str) -> str:
    return table_path(data_dir, name)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return scan_parquet(spark, path_of(data_dir, name))


def bronze_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows of batches a and b, combined as the bronze load does (not written)."""
    return union_strict(read(spark, data_dir, BATCH_A), read(spark, data_dir, BATCH_B))


def silver_of_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of :func:`bronze_rows` (not written)."""
    return silver_rows(bronze_rows(spark, data_dir))


def titles_in(spark: SparkSession, project: str, *layers: str) -> list[str]:
    """Name of the ``titles`` table in each of these layers, which are created if absent."""
    for layer in layers:
        create_layer(spark, project, layer)
    return [table_name(project, layer, "titles") for layer in layers]
