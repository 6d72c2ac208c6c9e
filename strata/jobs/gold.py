"""Gold-layer job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs import duck_sql
from strata.jobs.common import BATCH_A, BATCH_B, PROJECT, path_of, titles_in
from strata.jobs.arrivals import RECORD_COLUMNS, landed_stream, sink_folders
from strata.jobs.titles import APPLY_LANDED_RECORDS_SQL, CURRENT_TITLES_SQL, current_titles
from strata.operators.subtotals import titles_by_country_and_genre
from strata.plans import gold as gold_plan
from strata.plans import silver as silver_plan
from strata.plans.layout import create_layer, table_name
from strata.streaming.gold import keep_titles_by_month


GOLD_REFRESH_SQL = f"""
SELECT CASE WHEN date_added <> 'noIns' THEN CAST(left(date_added, 4) AS INTEGER) END AS year_added,
       CASE WHEN date_added <> 'noIns' THEN CAST(substr(date_added, 6, 2) AS INTEGER) END AS month_added,
       type, rating, count(*) AS rows, count(DISTINCT id) AS titles,
       min(TRY_CAST(release_year AS INTEGER)) AS first_release_year,
       max(TRY_CAST(release_year AS INTEGER)) AS last_release_year
FROM ({duck_sql.SILVER}) GROUP BY ALL
"""


def gold_refresh(spark: SparkSession, data_dir: str, project: str = PROJECT) -> DataFrame:
    """Batches to bronze to silver, then the gold report table built from silver."""
    create_layer(spark, project, "gold")
    paths = [path_of(data_dir, BATCH_A), path_of(data_dir, BATCH_B)]
    silver = silver_plan.bronze_to_silver(spark, paths, *titles_in(spark, project, "bronze", "silver"))
    return gold_plan.refresh_gold(silver, table_name(project, "gold", "titles_added"))


STREAM_GOLD_REFRESH_SQL = f"""
SELECT CASE WHEN date_added = 'noIns' THEN 'noIns' ELSE left(date_added, 7) END AS added_month, type, rating, count(*) AS titles,
       min(TRY_CAST(release_year AS BIGINT)) AS first_release_year, max(TRY_CAST(release_year AS BIGINT)) AS last_release_year
FROM ({APPLY_LANDED_RECORDS_SQL}) GROUP BY 1, 2, 3
"""


def stream_gold_refresh(spark: SparkSession, data_dir: str, sink: str | None = None, project: str = f"{PROJECT}_live") -> DataFrame:
    """The gold table of titles by month added, type and rating, kept current while records land."""
    create_layer(spark, project, "gold")
    path, checkpoint = sink_folders(spark, "titles_by_month", sink)
    return keep_titles_by_month(landed_stream(spark, data_dir), current_titles(spark, data_dir), RECORD_COLUMNS,
                                table_name(project, "gold", "titles_by_month"), path, checkpoint)


def _listed_sql(column: str) -> str:
    parts = f"list_distinct(list_transform(string_split({column}, ','), lambda p: {duck_sql.strip_sql('p')}))"
    given = f"list_filter({parts}, lambda p: p <> '' AND p <> 'notIns')"
    return f"CASE WHEN len({given}) > 0 THEN {given} ELSE [NULL] END"


GOLD_SUBTOTALS_SQL = f"""
WITH listed AS (SELECT id, unnest({_listed_sql('country')}) AS country, {_listed_sql('listed_in')} AS genres FROM ({CURRENT_TITLES_SQL})),
pairs AS (SELECT id, country, unnest(genres) AS genre FROM listed)
SELECT ['country_genre', 'country', 'genre', 'all'][grouping(country, genre) + 1] AS level, country, genre, count(DISTINCT id) AS titles
FROM pairs GROUP BY GROUPING SETS ((country, genre), (country), (genre), ())
"""


def gold_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current titles counted by country and genre, with subtotals."""
    return titles_by_country_and_genre(current_titles(spark, data_dir))
