"""Counts at several levels at once: every pair of two lists' values, each value alone, and all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import MISSING_SENTINEL, strip_unicode


def listed_values(column: str) -> Column:
    """The distinct comma-separated parts of a silver column, stripped; one null where none is left."""
    parts = F.array_distinct(F.transform(F.split(column, ","), strip_unicode))
    given = F.filter(parts, lambda p: (p != "") & (p != MISSING_SENTINEL))
    return F.when(F.size(given) > 0, given).otherwise(F.array(F.lit(None).cast("string")))


def titles_by_country_and_genre(titles: DataFrame) -> DataFrame:
    """Titles per country and genre, per country, per genre and in all.

    ``titles`` has one row per title.  ``level`` is country_genre, country, genre or
    all; a null in a column that the level names is a value like any other.  A title
    with several countries or genres counts once in each, and once in every subtotal:
    it counts in a subtotal by its first value of the column left out, so no ids are
    compared and each task sends one row per group.
    """
    countries = titles.select(listed_values("listed_in").alias("genres"), F.posexplode(listed_values("country")).alias("c", "country"))
    pairs = countries.select("c", "country", F.posexplode("genres").alias("g", "genre"), F.lit(1).alias("n"))
    # A row that counts nothing gives the overall count of an empty table.
    nothing = titles.sparkSession.range(1).selectExpr("0 AS c", "string(null) AS country", "0 AS g", "string(null) AS genre", "0 AS n")
    first = {"country_genre": F.lit(True), "country": F.col("g") == 0, "genre": F.col("c") == 0, "all": (F.col("c") == 0) & (F.col("g") == 0)}
    counts = pairs.unionByName(nothing).groupingSets([["country", "genre"], ["country"], ["genre"], []], "country", "genre").agg(
        F.grouping_id().alias("id"), *[F.sum(F.when(counted, F.col("n")).otherwise(0)).alias(f"n_{level}") for level, counted in first.items()])
    level = F.element_at(F.array(*map(F.lit, first)), (F.col("id") + 1).cast("int"))
    titles_at = F.element_at(F.array(*[F.col(f"n_{name}") for name in first]), (F.col("id") + 1).cast("int"))
    return counts.select(level.alias("level"), "country", "genre", titles_at.alias("titles")).where("titles > 0 or level = 'all'")
