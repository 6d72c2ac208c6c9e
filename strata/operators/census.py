"""Row and null counts read from Parquet footers instead of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import col_of
from strata.sources.tables import batch_folders, physical_table, split_name

CENSUS_SCHEMA = "column_name string, rows long, nulls long"


def footer_counts(spark: SparkSession, folders: list[str], schema: T.StructType) -> DataFrame:
    """column_name, rows and nulls of the top-level columns of Parquet files.

    Counts stand in the files' footers, so no column is read, however large the table.
    Nested columns are left out, as footers count only their parts.
    """
    # Spark pushes counts into footers only in its newer file source, set here for this query alone.
    session = spark.newSession()
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    flat = [f.name for f in schema.fields if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    files = session.read.schema(schema).parquet(*folders)
    counts = files.agg(F.count(F.lit(1)).alias("rows"), *[F.count(col_of(c)).alias(f"c{i}") for i, c in enumerate(flat)])
    columns = [F.struct(F.lit(c).alias("column_name"), F.col("rows"), (F.col("rows") - F.col(f"c{i}")).alias("nulls")) for i, c in enumerate(flat)]
    return counts.select(F.inline(F.array(*columns)))


def table_census(spark: SparkSession, table: str) -> DataFrame:
    """:func:`footer_counts` of a layer table that was written by batch."""
    folders = batch_folders(spark, table)
    if not folders:
        raise ValueError(f"{'.'.join(split_name(spark, table))} was not written by batch")
    return footer_counts(spark, list(folders.values()), spark.read.table(table).schema)
