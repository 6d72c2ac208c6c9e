"""Jobs over the cleaning rules and the silver layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.dates import (
    canonical_date_text,
    date_from_canonical,
    date_shape,
    mark_month,
    normalise_date_text,
    with_parsed_date,
)
from strata.functions.text import (
    NO_DATE_SENTINEL,
    is_missing,
    replace_null_tokens as token_free_text,
    strip_unicode,
)
from strata.jobs import duck_sql
from strata.jobs.common import (
    BATCH_A,
    BATCH_B,
    BATCH_DRIFT,
    COUNTRY_CODES,
    PROJECT,
    bronze_rows,
    path_of,
    read,
    silver_of_bronze,
    titles_in,
)
from strata.operators.clean import fill_missing as fill_missing_rows
from strata.operators.profile import filter_equals
from strata.plans import bronze as bronze_plan
from strata.plans import silver as silver_plan
from strata.plans.audit import audited_refresh
from strata.plans.drift import load_drifted
from strata.plans.layout import table_name
from strata.plans.layout import use_layer as use_layer_schema
from strata.sources.tables import restore_run


STRIP_TEXT_SQL = f"SELECT id, date_added, {duck_sql.strip_sql('date_added')} AS stripped FROM title_batch_a"


def strip_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of batch a: id, raw date_added, and the text with Unicode whitespace stripped."""
    a = read(spark, data_dir, BATCH_A)
    return a.select("id", "date_added", strip_unicode("date_added").alias("stripped"))


REPLACE_NULL_TOKENS_SQL = f"""
SELECT id, date_added,
       CASE WHEN s IS NULL OR s IN ('', 'None', 'nan', 'NaT') THEN 'noIns' ELSE s END AS token_free
FROM (SELECT *, {duck_sql.strip_sql('date_added')} AS s FROM title_batch_a)
"""


def replace_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of batch a: stripped date_added with null and null tokens as noIns."""
    a = read(spark, data_dir, BATCH_A)
    token_free = token_free_text(strip_unicode("date_added"), NO_DATE_SENTINEL)
    return a.select("id", "date_added", token_free.alias("token_free"))


PARSE_MIXED_DATES_SQL = f"SELECT id, date_added, {duck_sql.date_sql('date_added')} AS parsed FROM title_batch_a"


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of batch a: id, raw date_added and the calendar date found in it (or null)."""
    a = read(spark, data_dir, BATCH_A).select("id", "date_added")
    return with_parsed_date(a, "date_added", "parsed")


FORMAT_DATES_SQL = f"""
SELECT id, parsed, coalesce(CAST(parsed AS VARCHAR), 'noIns') AS date_text
FROM (SELECT id, {duck_sql.date_sql('date_added')} AS parsed FROM title_batch_a)
"""


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed dates of batch a rendered as ISO text, noIns where none was found."""
    parsed = parse_mixed_dates(spark, data_dir)
    text = F.coalesce(F.col("parsed").cast("string"), F.lit(NO_DATE_SENTINEL))
    return parsed.select("id", "parsed", text.alias("date_text"))


FLAG_MISSING_SQL = """
SELECT id, title, (title IS NULL OR trim(title, ' ') = '') AS title_missing FROM title_batch_a
"""


def flag_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of batch a: id, title and whether the title counts as missing."""
    a = read(spark, data_dir, BATCH_A)
    return a.select("id", "title", is_missing("title", a.schema["title"].dataType).alias("title_missing"))


def _fill_sql(column: str, text: str | None = None) -> str:
    text = text or column
    return f"CASE WHEN {column} IS NULL OR trim({text}, ' ') = '' THEN 'notIns' ELSE {text} END AS {column}"


FILL_MISSING_SQL = "SELECT " + ", ".join(
    _fill_sql(c, "CAST(id AS VARCHAR)" if c == "id" else
              "CAST(release_year AS VARCHAR)" if c == "release_year" else None)
    for c in ["id", "title", "date_added", "release_year", "type", "rating", "director",
              "cast_members", "country", "duration", "listed_in", "description"]
) + " FROM title_batch_a"


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch a with missing values as notIns in every column, all columns as text."""
    return fill_missing_rows(read(spark, data_dir, BATCH_A))


SILVER_CLEAN_SQL = duck_sql.SILVER


def silver_clean(spark: SparkSession, data_dir: str, project: str = PROJECT) -> DataFrame:
    """Bronze of batches a and b written, then the silver table built from it and read back."""
    bronze, silver = titles_in(spark, project, "bronze", "silver")
    bronze_plan.load_bronze(spark, [path_of(data_dir, BATCH_A), path_of(data_dir, BATCH_B)], bronze)
    return silver_plan.build_silver(spark, bronze, silver)


BRONZE_TO_SILVER_SQL = duck_sql.SILVER


def bronze_to_silver(spark: SparkSession, data_dir: str, project: str = PROJECT) -> DataFrame:
    """Batches to bronze to silver in one call; returns silver as read back."""
    bronze, silver = titles_in(spark, project, "bronze", "silver")
    paths = [path_of(data_dir, BATCH_A), path_of(data_dir, BATCH_B)]
    return silver_plan.bronze_to_silver(spark, paths, bronze, silver)


SILVER_INCREMENTAL_SQL = duck_sql.SILVER


def silver_incremental(spark: SparkSession, data_dir: str, project: str = f"{PROJECT}_appended") -> DataFrame:
    """Silver built from batch a; batch b appended to bronze; silver brought up to date."""
    bronze, silver = titles_in(spark, project, "bronze", "silver")
    bronze_plan.load_bronze(spark, [path_of(data_dir, BATCH_A)], bronze)
    silver_plan.build_silver(spark, bronze, silver)
    bronze_plan.append_bronze(spark, path_of(data_dir, BATCH_B), bronze)
    return silver_plan.refresh_silver(spark, bronze, silver)


WITHDRAW_BATCH_SQL = f"SELECT {duck_sql.silver_select(duck_sql.COLUMNS)} FROM title_batch_a"


def withdraw_batch(spark: SparkSession, data_dir: str, project: str = f"{PROJECT}_withdrawn") -> DataFrame:
    """Silver of batches a and b after batch b was taken back out of both layers."""
    bronze, silver = titles_in(spark, project, "bronze", "silver")
    paths = [path_of(data_dir, BATCH_A), path_of(data_dir, BATCH_B)]
    silver_plan.bronze_to_silver(spark, paths, bronze, silver)
    return bronze_plan.withdraw_delivery(spark, paths[1], bronze, silver)


CONFIGURED_REFRESH_SQL = duck_sql.SILVER


def configured_refresh(spark: SparkSession, data_dir: str, bronze_table: str | None = None,
                       silver_table: str | None = None) -> DataFrame:
    """Two scheduled runs into tables under full names (catalog.schema.table), the second with one more batch.

    The schemas must exist; without names, the tables lie in a project of this job.
    """
    if not (bronze_table and silver_table):
        names = titles_in(spark, f"{PROJECT}_scheduled", "bronze", "silver")
        bronze_table, silver_table = (f"spark_catalog.{name}" for name in names)
    paths = [path_of(data_dir, BATCH_A), path_of(data_dir, BATCH_B)]
    for delivered in (paths[:1], paths):
        silver_plan.bronze_to_silver(spark, delivered, bronze_table, silver_table)
    return spark.read.table(silver_table)


OBSERVED_LOAD_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{b}' AS delivery, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {duck_sql.date_text_sql(c) if c == 'date_added' else duck_sql.fill_sql(c)} = "
    f"'{'noIns' if c == 'date_added' else 'notIns'}') AS sentinels FROM {b}"
    for b in (BATCH_A, BATCH_B) for c in duck_sql.COLUMNS)


def observed_load_report(spark: SparkSession, data_dir: str, project: str = f"{PROJECT}_audited") -> DataFrame:
    """A refresh of bronze and silver that reports rows, nulls and sentinels of each delivery's columns."""
    paths = [path_of(data_dir, BATCH_A), path_of(data_dir, BATCH_B)]
    return audited_refresh(spark, paths, *titles_in(spark, project, "bronze", "silver"))


RESTORE_REFRESH_SQL = duck_sql.SILVER


def restore_refresh(spark: SparkSession, data_dir: str, project: str = f"{PROJECT}_restored") -> DataFrame:
    """Silver after a refresh that left out a delivery by mistake was undone."""
    tables = titles_in(spark, project, "bronze", "silver")
    a, b = path_of(data_dir, BATCH_A), path_of(data_dir, BATCH_B)
    for run, delivered in {"first": [a], "second": [a, b], "mistaken": [b]}.items():
        silver_plan.bronze_to_silver(spark, delivered, *tables, run=run)
    restore_run(spark, "second", tables)
    return spark.read.table(tables[1])


LOAD_DRIFTED_DELIVERY_SQL = f"""
SELECT {duck_sql.silver_select(duck_sql.COLUMNS)} FROM (
  SELECT id, Title AS title, date_added,
         TRY_CAST(nullif(regexp_extract({duck_sql.strip_sql('release_year')}, '^([0-9]+)(\\.0)?$', 1), '') AS BIGINT) AS release_year,
         type, rating, director, cast_members, name AS country, duration, CAST(NULL AS VARCHAR) AS listed_in, description
  FROM title_batch_drift
  LEFT JOIN (SELECT country_code, arg_min(country, country_id) AS name FROM country_codes GROUP BY 1) USING (country_code))
"""


def load_drifted_delivery(spark: SparkSession, data_dir: str, project: str = f"{PROJECT}_drifted") -> DataFrame:
    """The silver rows that a drifted delivery adds to those of batch a; what can't be mapped is listed in bronze."""
    bronze, silver = titles_in(spark, project, "bronze", "silver")
    silver_plan.bronze_to_silver(spark, [path_of(data_dir, BATCH_A)], bronze, silver)
    return load_drifted(spark, path_of(data_dir, BATCH_DRIFT), read(spark, data_dir, COUNTRY_CODES), bronze, silver,
                        table_name(project, "bronze", "unmapped_values"))


USE_LAYER_SQL = duck_sql.SILVER


def use_layer(spark: SparkSession, data_dir: str, project: str = PROJECT) -> DataFrame:
    """Read the unqualified name ``titles`` with the silver layer selected.

    Both layers of one project hold a ``titles`` table; the previous current
    schema is restored afterwards.  The name is resolved when the DataFrame is
    created, so the result keeps reading the silver table after the switch back.
    """
    paths = [path_of(data_dir, BATCH_A), path_of(data_dir, BATCH_B)]
    silver_plan.bronze_to_silver(spark, paths, *titles_in(spark, project, "bronze", "silver"))
    before = spark.catalog.currentDatabase()
    with use_layer_schema(spark, project, "silver"):
        rows = spark.read.table("titles")
    if spark.catalog.currentDatabase() != before:
        raise RuntimeError("the previous schema was not restored")
    return rows


FILTER_SENTINEL_SQL = f"SELECT * FROM ({duck_sql.SILVER}) WHERE date_added = 'noIns'"


def filter_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows whose date_added is exactly noIns.

    On a stored silver table the same filter reaches the Parquet scan.
    """
    silver = silver_of_bronze(spark, data_dir)
    # A filter on an exploded row stays above the cleaning, which would else be repeated in it.
    rows = silver.select(F.inline(F.array(F.struct(*silver.columns))))
    return filter_equals(rows, "date_added", NO_DATE_SENTINEL)


def _raw_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw date_added values of both batches with their rows, so that each text is parsed once."""
    return bronze_rows(spark, data_dir).groupBy("date_added").agg(F.count(F.lit(1)).alias("rows"))


DISTINCT_CLEAN_DATES_SQL = f"SELECT date_added, count(*) AS rows FROM ({duck_sql.SILVER}) GROUP BY date_added"


def distinct_clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct silver date_added values with their row counts."""
    cleaned = with_parsed_date(_raw_dates(spark, data_dir), "date_added", "date_added",
                               as_text=True, sentinel=NO_DATE_SENTINEL)
    return cleaned.groupBy("date_added").agg(F.sum("rows").alias("rows"))


DATE_REJECTS_SQL = f"""
SELECT date_added AS raw_date_added, count(*) AS rows FROM ({duck_sql.BRONZE})
WHERE {duck_sql.date_sql('date_added')} IS NULL GROUP BY date_added
"""


def date_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw date_added texts that cleaning turned into noIns, with their row counts."""
    parsed = with_parsed_date(_raw_dates(spark, data_dir), "date_added", "parsed")
    # As in filter_sentinel, the exploded row keeps the filter from copying the parser.
    rows = parsed.select(F.inline(F.array(F.struct(F.col("date_added").alias("raw_date_added"), "rows", "parsed"))))
    return rows.where(F.col("parsed").isNull()).drop("parsed")


def date_shape_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw date_added values of both batches counted by recognised shape.

    ``shape`` is one of the parser's accepted shapes, or ``missing`` (null,
    blank or a null token) or ``unrecognised``.  ``parsed_rows`` counts rows
    whose value became a date; the rest of a recognised shape were impossible
    or out-of-range dates.  ``padded_rows`` counts values with surrounding
    whitespace and ``distinct_values`` the distinct raw texts.
    """
    staged = _raw_dates(spark, data_dir).withColumn("_norm", normalise_date_text("date_added"))
    staged = staged.withColumn("_marked", mark_month("_norm"))
    parsed = staged.select(
        "date_added", "rows", date_shape("_marked").alias("_shape"),
        date_from_canonical(canonical_date_text("_marked")).alias("_parsed"),
    )
    stripped = strip_unicode("date_added")
    shape = (
        F.when(F.col("_shape").isNotNull(), F.col("_shape"))
        .when(stripped.isNull() | stripped.isin("", "None", "nan", "NaT", NO_DATE_SENTINEL), F.lit("missing"))
        .otherwise(F.lit("unrecognised"))
    )
    return parsed.groupBy(shape.alias("shape")).agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(F.col("_parsed").isNotNull(), F.col("rows")).otherwise(0)).alias("parsed_rows"),
        F.sum(F.when(stripped != F.col("date_added"), F.col("rows")).otherwise(0)).alias("padded_rows"),
        F.count("date_added").alias("distinct_values"),
    )


DATE_ADDED_MONTHLY_COUNTS_SQL = f"""
SELECT CASE WHEN date_added = 'noIns' THEN 'noIns' ELSE left(date_added, 7) END AS month,
       count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM ({duck_sql.SILVER}) GROUP BY 1
"""


def date_added_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows and distinct ids per month added (yyyy-MM), noIns as its own month."""
    silver = silver_of_bronze(spark, data_dir)
    month = F.when(F.col("date_added") == NO_DATE_SENTINEL, F.lit(NO_DATE_SENTINEL)).otherwise(
        F.substring("date_added", 1, 7)
    )
    return silver.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids")
    )


TITLES_BY_TYPE_AND_RATING_SQL = f"""
SELECT type, rating, count(*) AS rows, count(DISTINCT id) AS distinct_ids FROM ({duck_sql.SILVER}) GROUP BY 1, 2
"""


def titles_by_type_and_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows and distinct ids per (type, rating) value pair."""
    silver = silver_of_bronze(spark, data_dir)
    return silver.groupBy("type", "rating").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids")
    )
