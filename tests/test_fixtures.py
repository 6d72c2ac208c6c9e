"""Small hand-built inputs: the three-title example, ANSI on and off, empty inputs."""

from __future__ import annotations

import pytest

from strata.operators.clean import clean_silver, fill_missing

# Made-up titles in the bronze layout.
TITLES = [
    (1, "A", "January 1, 2020", 2020, "Movie", "PG"),
    (2, "B", "2020-05-10", 2021, "TV Show", "R"),
    (3, "C", None, 2022, "Movie", "PG-13"),
]
SCHEMA = "id bigint, title string, date_added string, release_year bigint, type string, rating string"


@pytest.fixture(params=["true", "false"], ids=["ansi_on", "ansi_off"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def test_three_titles_clean_the_same_under_either_ansi_setting(spark, ansi):
    silver = clean_silver(spark.createDataFrame(TITLES, SCHEMA))
    assert silver.dtypes == [(c, "string") for c in silver.columns]
    assert [tuple(r) for r in silver.orderBy("id").collect()] == [
        ("1", "A", "2020-01-01", "2020", "Movie", "PG"),
        ("2", "B", "2020-05-10", "2021", "TV Show", "R"),
        ("3", "C", "noIns", "2022", "Movie", "PG-13"),
    ]


def test_fill_with_nulls_in_typed_columns_under_either_ansi_setting(spark, ansi):
    df = spark.createDataFrame([(2020, None, 1.5), (None, True, None)], "year bigint, flag boolean, score double")
    assert [tuple(r) for r in fill_missing(df).collect()] == [("2020", "notIns", "1.5"), ("notIns", "true", "notIns")]
