"""Jobs over the delivery batches and the bronze layer.

Each ``*_SQL`` constant states the job's result in DuckDB SQL over the
delivered tables (registered as views under their table names); the tests
compare the job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.jobs import duck_sql
from strata.jobs.common import BATCH_A, BATCH_B, BATCH_DRIFT, COUNTRY_CODES, PROJECT, bronze_rows, path_of, read, titles_in
from strata.operators.combine import (
    merge_outer as merge_outer_rows,
    rows_in_both,
    schema_mismatch_frame,
    schema_mismatches,
    union_strict as union_strict_rows,
)
from strata.operators.census import table_census
from strata.operators.conform import conform
from strata.operators.profile import top_keys
from strata.operators.versions import distinct_rows, repeated_rows, rows_and_versions, shared_versions
from strata.plans import bronze as bronze_plan
from strata.plans.layout import create_layer, table_name
from strata.sources.batches import scan_parquet
from strata.sources.landing import land_parquet
from strata.sources.tables import overwrite_table as overwrite_layer_table

BRONZE_COLUMNS = (
    "id, title, date_added, release_year, type, rating, director, cast_members, "
    "country, duration, listed_in, description"
)

BRONZE_SQL = "SELECT * FROM title_batch_a UNION ALL BY NAME SELECT * FROM title_batch_b"


def bronze_load(spark: SparkSession, data_dir: str, project: str = PROJECT) -> DataFrame:
    """Load batches a and b into the bronze table of ``project``, replacing its earlier rows."""
    create_layer(spark, project, "bronze", "Batches as delivered")
    (target,) = titles_in(spark, project, "bronze")
    paths = [path_of(data_dir, BATCH_A), path_of(data_dir, BATCH_B)]
    return bronze_plan.load_bronze(spark, paths, target)


BATCH_SCHEMA_MISMATCH_SQL = """
WITH a AS (
  SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
         WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' ELSE lower(column_type) END AS t
  FROM (DESCRIBE title_batch_a)),
b AS (
  SELECT column_name, CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint'
         WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' ELSE lower(column_type) END AS t
  FROM (DESCRIBE title_batch_drift))
SELECT coalesce(a.column_name, b.column_name) AS column_name,
       a.column_name IS NOT NULL AS in_first, b.column_name IS NOT NULL AS in_second,
       a.t AS first_type, b.t AS second_type
FROM a FULL JOIN b ON a.column_name = b.column_name
WHERE a.t IS NULL OR b.t IS NULL
   OR (a.t <> b.t AND NOT (a.t IN ('tinyint', 'smallint', 'int', 'bigint', 'float', 'double')
                           AND b.t IN ('tinyint', 'smallint', 'int', 'bigint', 'float', 'double')))
"""


def batch_schema_mismatch(spark: SparkSession, data_dir: str, project: str = f"{PROJECT}_rejected") -> DataFrame:
    """Columns of batch a and the drifted batch that make a bronze load of the pair fail.

    The load itself is attempted too: it must raise naming those columns and
    leave no bronze table behind.  Only schemas are read.
    """
    first = read(spark, data_dir, BATCH_A).schema
    second = read(spark, data_dir, BATCH_DRIFT).schema
    mismatches = schema_mismatch_frame(spark, first, second)
    (target,) = titles_in(spark, project, "bronze")
    try:
        bronze_plan.load_bronze(spark, [path_of(data_dir, BATCH_A), path_of(data_dir, BATCH_DRIFT)], target)
    except ValueError as error:
        named = [row[0] for row in schema_mismatches(first, second)]
        if not all(name in str(error) for name in named):
            raise
    else:
        raise AssertionError("a load of mismatched batches must fail")
    if spark.catalog.tableExists(target):
        raise AssertionError("a rejected load must not create the bronze table")
    return mismatches


SCAN_PARQUET_SQL = "SELECT * FROM title_batch_b"


def scan_parquet_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch b exactly as stored."""
    return scan_parquet(spark, path_of(data_dir, BATCH_B))


UNION_STRICT_SQL = BRONZE_SQL


def union_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches a and b combined by name after the column check (nothing written)."""
    return union_strict_rows(read(spark, data_dir, BATCH_A), read(spark, data_dir, BATCH_B))


OVERWRITE_TABLE_SQL = "SELECT * FROM title_batch_a"


def overwrite_table(spark: SparkSession, data_dir: str, project: str = f"{PROJECT}_replaced") -> DataFrame:
    """Write the drifted batch to a table, then replace it (rows and schema) with batch a."""
    (target,) = titles_in(spark, project, "bronze")
    overwrite_layer_table(read(spark, data_dir, BATCH_DRIFT), target)
    return overwrite_layer_table(read(spark, data_dir, BATCH_A), target)


RAW_LANDING_COPY_SQL = "SELECT * FROM title_batch_a"


def raw_landing_copy(spark: SparkSession, data_dir: str, project: str = PROJECT) -> DataFrame:
    """Copy batch a into the raw layer of ``project`` and read the copy back."""
    return land_parquet(read(spark, data_dir, BATCH_A), project, BATCH_A)


UPSERT_BATCH_BY_ID_SQL = f"""
SELECT {BRONZE_COLUMNS} FROM title_batch_a a
WHERE NOT EXISTS (SELECT 1 FROM title_batch_b b WHERE b.id = a.id)
UNION ALL
SELECT {BRONZE_COLUMNS.replace('release_year', 'CAST(release_year AS BIGINT) AS release_year')}
FROM title_batch_b
"""


def upsert_batch_by_id(spark: SparkSession, data_dir: str, project: str = f"{PROJECT}_merged") -> DataFrame:
    """Bronze holding batch a, then batch b merged into it by id."""
    (target,) = titles_in(spark, project, "bronze")
    bronze_plan.load_bronze(spark, [path_of(data_dir, BATCH_A)], target)
    return bronze_plan.upsert_bronze(spark, path_of(data_dir, BATCH_B), target)


BRONZE_APPEND_BATCH_SQL = BRONZE_SQL


def bronze_append_batch(spark: SparkSession, data_dir: str, project: str = f"{PROJECT}_appended") -> DataFrame:
    """Bronze of batch a, then batch b appended; the drifted batch is refused by the column check."""
    (target,) = titles_in(spark, project, "bronze")
    bronze_plan.load_bronze(spark, [path_of(data_dir, BATCH_A)], target)
    try:
        bronze_plan.append_bronze(spark, path_of(data_dir, BATCH_DRIFT), target)
    except ValueError:
        pass
    else:
        raise AssertionError("the drifted batch must fail the column check")
    return bronze_plan.append_bronze(spark, path_of(data_dir, BATCH_B), target)


BRONZE_DISTINCT_ROWS_SQL = f"SELECT DISTINCT * FROM ({BRONZE_SQL})"


def bronze_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with exact repeated rows removed (nulls equal)."""
    return distinct_rows(bronze_rows(spark, data_dir))


MERGE_OUTER_SQL = """
SELECT coalesce(a.id, b.id) AS id,
  a.title AS title_left, a.date_added AS date_added_left, a.release_year AS release_year_left,
  a.type AS type_left, a.rating AS rating_left, a.director AS director_left,
  a.cast_members AS cast_members_left, a.country AS country_left, a.duration AS duration_left,
  a.listed_in AS listed_in_left, a.description AS description_left,
  b.title AS title_right, b.date_added AS date_added_right, b.release_year AS release_year_right,
  b.type AS type_right, b.rating AS rating_right, b.director AS director_right,
  b.cast_members AS cast_members_right, b.country AS country_right, b.duration AS duration_right,
  b.listed_in AS listed_in_right, b.description AS description_right
FROM title_batch_a a FULL OUTER JOIN title_batch_b b ON a.id = b.id
"""


def merge_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join of batches a and b on id, other columns suffixed by side."""
    return merge_outer_rows(read(spark, data_dir, BATCH_A), read(spark, data_dir, BATCH_B), "id")


BUCKETED_TITLE_MERGE_SQL = MERGE_OUTER_SQL


def bucketed_title_merge(spark: SparkSession, data_dir: str, project: str = f"{PROJECT}_bucketed", buckets: int = 32) -> DataFrame:
    """The outer merge of both batches on id, from tables that keep them bucketed by id.

    Stored once, the tables can be merged any number of times without a shuffle.
    """
    create_layer(spark, project, "bronze")
    stored = [overwrite_layer_table(read(spark, data_dir, b), table_name(project, "bronze", b), bucket_by="id", buckets=buckets)
              for b in (BATCH_A, BATCH_B)]
    # A broadcast would copy a whole table that lies in the right places already.
    return merge_outer_rows(*[table.hint("merge") for table in stored])


LAYER_CENSUS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM ({BRONZE_SQL})"
    for c in duck_sql.COLUMNS)


def layer_census(spark: SparkSession, data_dir: str, project: str = PROJECT) -> DataFrame:
    """Rows and nulls of every bronze column, from the table's file footers alone."""
    (bronze,) = titles_in(spark, project, "bronze")
    bronze_plan.load_bronze(spark, [path_of(data_dir, BATCH_A), path_of(data_dir, BATCH_B)], bronze)
    return table_census(spark, bronze)


BATCH_OVERLAP_IDS_SQL = """
SELECT a.id, a.rows_a, b.rows_b
FROM (SELECT id, count(*) AS rows_a FROM title_batch_a GROUP BY id) a
JOIN (SELECT id, count(*) AS rows_b FROM title_batch_b GROUP BY id) b ON a.id = b.id
"""


def batch_overlap_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered in both batches, with their row count in each."""
    return rows_in_both(read(spark, data_dir, BATCH_A), read(spark, data_dir, BATCH_B), "id")


_B_AS_A = (
    "SELECT id, title, date_added, CAST(release_year AS BIGINT) AS release_year, type, rating, "
    "director, cast_members, country, duration, listed_in, description FROM title_batch_b"
)

BATCH_VERSION_COMPARE_SQL = f"""
WITH va AS (SELECT DISTINCT {BRONZE_COLUMNS} FROM title_batch_a),
     vb AS (SELECT DISTINCT * FROM ({_B_AS_A})),
     ca AS (SELECT id, count(*) AS versions_a FROM va GROUP BY id),
     cb AS (SELECT id, count(*) AS versions_b FROM vb GROUP BY id),
     cs AS (
       SELECT va.id, count(*) AS versions_shared FROM va JOIN vb
         ON va.id = vb.id
        AND va.title IS NOT DISTINCT FROM vb.title
        AND va.date_added IS NOT DISTINCT FROM vb.date_added
        AND va.release_year IS NOT DISTINCT FROM vb.release_year
        AND va.type IS NOT DISTINCT FROM vb.type
        AND va.rating IS NOT DISTINCT FROM vb.rating
        AND va.director IS NOT DISTINCT FROM vb.director
        AND va.cast_members IS NOT DISTINCT FROM vb.cast_members
        AND va.country IS NOT DISTINCT FROM vb.country
        AND va.duration IS NOT DISTINCT FROM vb.duration
        AND va.listed_in IS NOT DISTINCT FROM vb.listed_in
        AND va.description IS NOT DISTINCT FROM vb.description
       GROUP BY va.id)
SELECT ca.id, ca.versions_a, cb.versions_b, coalesce(cs.versions_shared, 0) AS versions_shared
FROM ca JOIN cb ON ca.id = cb.id LEFT JOIN cs ON cs.id = ca.id
"""


def batch_version_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """For ids in both batches: distinct versions in a, in b, and in both."""
    a = read(spark, data_dir, BATCH_A)
    b = read(spark, data_dir, BATCH_B).select(*a.columns)
    b = b.withColumn("release_year", F.col("release_year").cast("bigint"))
    return shared_versions(a, b, "id")


DUPLICATE_ROWS_REPORT_SQL = f"""
SELECT *, count(*) AS copies FROM ({BRONZE_SQL}) GROUP BY ALL HAVING count(*) >= 2
"""


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows occurring more than once, with their number of copies."""
    return repeated_rows(bronze_rows(spark, data_dir), 2)


ROWS_PER_TITLE_ID_SQL = f"""
SELECT id, count(*) AS rows, count(DISTINCT ({BRONZE_COLUMNS})) AS versions
FROM ({BRONZE_SQL}) GROUP BY id
"""


def rows_per_title_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title id: bronze rows and distinct record versions."""
    return rows_and_versions(bronze_rows(spark, data_dir), "id")


TOP_RESENT_TITLES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rows DESC, id) AS INTEGER) AS rank, id, rows
FROM (SELECT id, count(*) AS rows FROM ({BRONZE_SQL}) GROUP BY id)
QUALIFY rank <= 20
"""


def top_resent_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 ids with most bronze rows (ties: smaller id first)."""
    return top_keys(bronze_rows(spark, data_dir), "id", 20)


DRIFT_BATCH_CONFORM_SQL = """
SELECT id, Title AS title, date_added,
       CASE WHEN TRY_CAST(trim(release_year) AS DOUBLE) = floor(TRY_CAST(trim(release_year) AS DOUBLE))
            THEN CAST(TRY_CAST(trim(release_year) AS DOUBLE) AS BIGINT) END AS release_year,
       type, rating, director, cast_members, coalesce(name, country_code) AS country, duration,
       CAST(NULL AS VARCHAR) AS listed_in, description
FROM title_batch_drift
LEFT JOIN (SELECT country_code, arg_min(country, country_id) AS name FROM country_codes GROUP BY 1) USING (country_code)
"""


def drift_batch_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drifted batch mapped onto batch a's schema, checked to load with batch a.

    ``Title`` becomes ``title``, ``release_year`` text becomes BIGINT, and
    ``listed_in``, which the drifted batch lacks, is null.  ``country_code`` becomes
    the country's name, of several the one with the least ``country_id``; a code
    without a name stays.
    """
    a = read(spark, data_dir, BATCH_A)
    drift = read(spark, data_dir, BATCH_DRIFT)
    conformed = conform(drift, a.schema, {"country_code": "country"})
    union_strict_rows(a.limit(0), conformed)
    names = read(spark, data_dir, COUNTRY_CODES).groupBy(F.col("country_code").alias("country")).agg(
        F.min_by("country", "country_id").alias("name"))
    named = conformed.join(names, "country", "left").withColumn("country", F.coalesce("name", "country"))
    return named.select(a.columns)
