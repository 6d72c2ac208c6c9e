"""Profiling jobs: shape, nulls, distinct and frequent values and data-quality figures of bronze and silver, as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import MISSING_SENTINEL, NO_DATE_SENTINEL, NULL_TOKENS
from strata.jobs.common import (
    BATCH_A,
    BATCH_B,
    PROFILED_COLUMNS,
    bronze_rows,
    read,
    silver_of_bronze,
)
from strata.jobs import duck_sql
from strata.operators import profile
from strata.operators.overlap import value_overlap
from strata.operators.sampling import sample_per_group

TABLE_SHAPE_SQL = """
SELECT count(*) AS row_count, CAST(12 AS INTEGER) AS column_count,
       ['description', 'listed_in', 'duration', 'country', 'cast_members', 'director', 'rating',
        'type', 'release_year', 'date_added', 'title', 'id'] AS column_names
FROM title_batch_b
"""


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count and column names of batch b as stored."""
    return profile.table_shape(read(spark, data_dir, BATCH_B))


_A_COLUMNS = ["id", "title", "date_added", "release_year", "type", "rating", "director",
              "cast_members", "country", "duration", "listed_in", "description"]

NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _A_COLUMNS
) + " FROM title_batch_a"


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the null count of every column of batch a, under its name."""
    return profile.null_counts(read(spark, data_dir, BATCH_A))


_BRONZE = "SELECT * FROM title_batch_a UNION ALL BY NAME SELECT * FROM title_batch_b"

DISTINCT_VALUES_SQL = " UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM ({_BRONZE})"
    for c in PROFILED_COLUMNS
)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values (null included) of date_added, release_year, type and rating."""
    return profile.distinct_values(bronze_rows(spark, data_dir), PROFILED_COLUMNS)


PREVIEW_ROWS_SQL = f"""
SELECT * FROM ({_BRONZE})
ORDER BY id NULLS FIRST, title NULLS FIRST, date_added NULLS FIRST, release_year NULLS FIRST,
         type NULLS FIRST, rating NULLS FIRST, director NULLS FIRST, cast_members NULLS FIRST,
         country NULLS FIRST, duration NULLS FIRST, listed_in NULLS FIRST, description NULLS FIRST
LIMIT 20
"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 20 bronze rows ordered by every column, id first."""
    return profile.preview_rows(bronze_rows(spark, data_dir), 20)


PROJECT_COLUMNS_SQL = "SELECT id, date_added FROM title_batch_a"


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch a reduced to id and date_added."""
    return profile.project_columns(read(spark, data_dir, BATCH_A), ["id", "date_added"])


BRONZE_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i} AS INTEGER) AS position, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, count(DISTINCT {c}) AS distinct_count, "
    f"count(*) AS row_count FROM ({_BRONZE})"
    for i, c in enumerate(_A_COLUMNS, start=1)
)


def bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bronze column: position, null count, distinct non-null count, row count."""
    return profile.column_nulls_and_distincts(bronze_rows(spark, data_dir))


def _sentinel(c: str) -> str:
    return "noIns" if c == "date_added" else "notIns"


SILVER_PROFILE_SQL = f"WITH silver AS ({duck_sql.SILVER}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({i} AS INTEGER) AS position, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    f"count(*) FILTER (WHERE {c} = '{_sentinel(c)}') AS sentinel_count, "
    f"count(DISTINCT {c}) AS distinct_count, count(*) AS row_count FROM silver"
    for i, c in enumerate(_A_COLUMNS, start=1)
)


def silver_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per silver column: position, nulls, sentinel values, distinct values, row count."""
    silver = silver_of_bronze(spark, data_dir)
    return profile.sentinel_profile(silver, {"date_added": NO_DATE_SENTINEL}, MISSING_SENTINEL)


COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"count(*) FILTER (WHERE {c} IS NULL OR trim(CAST({c} AS VARCHAR), ' ') = '') AS missing_count, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {duck_sql.strip_sql(c)} <> CAST({c} AS VARCHAR)) "
    f"AS padded_count, CAST(min(length(CAST({c} AS VARCHAR))) AS INTEGER) AS min_length, "
    f"CAST(max(length(CAST({c} AS VARCHAR))) AS INTEGER) AS max_length FROM title_batch_a"
    for c in _A_COLUMNS
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of batch a: missing, padded, shortest and longest text."""
    return profile.column_quality(read(spark, data_dir, BATCH_A))


CLEANING_IMPACT_SQL = f"WITH bronze AS ({_BRONZE}), silver AS ({duck_sql.SILVER}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, "
    f"(SELECT count(*) FILTER (WHERE {c} IS NULL) FROM bronze) AS null_before, "
    f"(SELECT count(*) FILTER (WHERE {c} = '{_sentinel(c)}') FROM silver) AS sentinel_after, "
    f"(SELECT count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) FROM bronze) AS distinct_before, "
    f"(SELECT count(DISTINCT {c}) FROM silver) AS distinct_after"
    for c in _A_COLUMNS
)


def cleaning_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: bronze nulls, silver sentinels, distinct values before and after cleaning."""
    return profile.cleaning_figures(bronze_rows(spark, data_dir))


SENTINEL_TOKENS = [MISSING_SENTINEL, NO_DATE_SENTINEL] + [t for t in NULL_TOKENS if t]

SENTINEL_COLLISIONS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS token, count(*) AS rows FROM ({_BRONZE}) "
    f"WHERE CAST({c} AS VARCHAR) IN ('notIns', 'noIns', 'None', 'nan', 'NaT') GROUP BY 2"
    for c in _A_COLUMNS
)


def sentinel_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze values already equal to a sentinel or a null token, per column and token."""
    return profile.token_hits(bronze_rows(spark, data_dir), SENTINEL_TOKENS)


TOP_VALUES_PER_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT * FROM (SELECT '{c}' AS column_name, "
    f"CAST(row_number() OVER (ORDER BY count(*) DESC, CAST({c} AS VARCHAR) ASC NULLS FIRST) AS INTEGER) AS rank, "
    f"CAST({c} AS VARCHAR) AS value, count(*) AS rows FROM ({_BRONZE}) GROUP BY {c}) WHERE rank <= 10"
    for c in PROFILED_COLUMNS
)


def top_values_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent values of each profiled bronze column."""
    return profile.top_values(bronze_rows(spark, data_dir), PROFILED_COLUMNS, 10)


def approx_distinct_per_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-null values of every bronze column."""
    return profile.approx_distinct(bronze_rows(spark, data_dir))


def release_year_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of release_year per raw type value (null type is a group)."""
    bronze = bronze_rows(spark, data_dir)
    q = F.percentile_approx("release_year", [0.25, 0.5, 0.75], 10000)
    return bronze.groupBy("type").agg(q.alias("q")).select(
        "type",
        F.col("q")[0].cast("bigint").alias("q25"),
        F.col("q")[1].cast("bigint").alias("q50"),
        F.col("q")[2].cast("bigint").alias("q75"),
    )


# A rating that is really a running time or a season count.
DURATION_PATTERN = r"^\s*\d+\s*(?:min|mins|minutes|seasons?)\s*$"

MISPLACED_RATINGS_SQL = f"""
SELECT rating, count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM ({_BRONZE})
WHERE regexp_matches(lower(rating), '{DURATION_PATTERN}')
GROUP BY rating
"""


def misplaced_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rating values that hold a duration (``74 min``, ``2 Seasons``), with row and id counts.

    Such values usually mean the provider shifted a field; they pass the
    silver rules untouched, so this report is how they are found.
    """
    bronze = bronze_rows(spark, data_dir)
    looks_like_duration = F.lower(F.col("rating")).rlike(DURATION_PATTERN)
    return bronze.where(looks_like_duration).groupBy("rating").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids")
    )


def delivery_value_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of each column in batch a, in batch b and in both."""
    return value_overlap(read(spark, data_dir, BATCH_A), read(spark, data_dir, BATCH_B))


def sample_rows_per_type(spark: SparkSession, data_dir: str, rows: int = 100, seed: int = 42) -> DataFrame:
    """An equal-chance sample of the bronze rows of every type."""
    return sample_per_group(bronze_rows(spark, data_dir), "type", rows, seed)
