"""Gold layer: reporting aggregates built from silver.

The gold table counts catalogue titles by type, rating and the year and
month they were added, on cleaned values.  One aggregation with partial
aggregation before its shuffle; distinct ids are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.text import NO_DATE_SENTINEL
from strata.sources.tables import overwrite_table


def titles_added_report(silver: DataFrame) -> DataFrame:
    """Per (year_added, month_added, type, rating): rows, distinct titles, release-year span.

    ``year_added``/``month_added`` are null for rows without a readable date;
    ``release_year`` values that are not numbers (the missing sentinel) are ignored.
    """
    dated = F.col("date_added") != F.lit(NO_DATE_SENTINEL)
    year = F.when(dated, F.substring("date_added", 1, 4).cast("int"))
    month = F.when(dated, F.substring("date_added", 6, 2).cast("int"))
    release = F.col("release_year").try_cast("int")
    return silver.groupBy(
        year.alias("year_added"), month.alias("month_added"), F.col("type"), F.col("rating")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("titles"),
        F.min(release).alias("first_release_year"),
        F.max(release).alias("last_release_year"),
    )


# What decides where a title counts in the table of titles by month.
GROUP = ["added_month", "type", "rating"]


def title_groups(silver: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` of silver rows, with the group each title counts in and its release year, if that is a number.

    ``added_month`` is yyyy-MM, or the sentinel of rows without a readable date.
    """
    month = F.when(F.col("date_added") == NO_DATE_SENTINEL, F.lit(NO_DATE_SENTINEL)).otherwise(F.substring("date_added", 1, 7))
    return silver.select(*keep, month.alias("added_month"), "type", "rating", F.col("release_year").try_cast("bigint").alias("release_year"))


def titles_by_month(counts: DataFrame) -> DataFrame:
    """Titles and release-year span per group, from titles counted (``n``) by group and release year."""
    return counts.groupBy(*GROUP).agg(
        F.sum("n").cast("bigint").alias("titles"),
        F.min("release_year").alias("first_release_year"),
        F.max("release_year").alias("last_release_year"),
    )


def refresh_gold(silver: DataFrame, gold_table: str, *, format: str = "parquet") -> DataFrame:
    """Rebuild the gold report table from silver rows; returns it as read back."""
    return overwrite_table(titles_added_report(silver), gold_table, format=format)
