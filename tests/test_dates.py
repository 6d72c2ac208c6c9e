"""The mixed-format date parser."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strata.functions.dates import parse_mixed_dates, with_parsed_date
from strata.jobs import silver
from tests import python_dates
from tests.conftest import table_folder

# Made-up date texts covering each accepted shape and the rejected ones.
CASES = [
    ("Jan2 2017", None), ("Jan1 4 2017", None), ("2Jan 2017", None),
    ("august 4, 2017", "2017-08-04"), (" August 4, 2017 ", "2017-08-04"),
    ("\tAugust 4, 2017\n", "2017-08-04"), ("\xa0August 4, 2017\xa0", "2017-08-04"),
    ("Sep 9, 2019", "2019-09-09"), ("Sept 9, 2019", "2019-09-09"), ("9 September 2019", "2019-09-09"),
    ("09-Sep-2019", "2019-09-09"), ("May 5, 2019", "2019-05-05"), ("March 3rd, 2021", "2021-03-03"),
    ("Thu Sep 25 2003", "2003-09-25"), ("2020/5/10", "2020-05-10"), ("20200510", "2020-05-10"),
    ("2020-05-10 13:45:00", "2020-05-10"), ("2020-05-10T23:30:00-03:00", "2020-05-10"),
    ("03/04/2021", "2021-03-04"), ("13/04/2021", "2021-04-13"), ("2005", "2005-01-01"),
    ("2005-11", "2005-11-01"), ("November 2005", "2005-11-01"), ("February 29, 2020", "2020-02-29"),
    ("1677-09-22", "1677-09-22"), ("2262-04-11", "2262-04-11"),
    ("February 29, 2021", None), ("2019-02-30", None), ("2020-05-10 25:00:00", None), ("unknown", None),
    ("1500-01-01", None), ("9999-12-31", None), ("1677-09-21", None), ("2262-04-12", None),
    (None, None), ("", None), ("   ", None), ("\t", None), ("None", None), ("nan", None), ("NaT", None),
    ("noIns", None), ("today", None), ("2005Q1", None), ("3/7/99", None), ("TBD", None), ("-", None),
    ("Mon", None), ("m4 2017", None), ("aug sep 2017", None), ("13/13/2021", None),
]


def test_documented_cases(spark):
    df = spark.createDataFrame(CASES, "raw string, want string")
    out = with_parsed_date(df, "raw", "got", as_text=True)
    bad = [(r.raw, r.want, r.got) for r in out.collect() if (None if r.got == "noIns" else r.got) != r.want]
    assert bad == []


def test_single_expression_form_agrees(spark):
    df = spark.createDataFrame(CASES, "raw string, want string")
    out = df.select("raw", parse_mixed_dates("raw").cast("string").alias("got"))
    bad = [(r.raw, r.got) for r in out.collect() if r.got != dict(CASES)[r.raw]]
    assert bad == []


def test_python_reading_agrees_on_cases():
    assert [(raw, python_dates.parse(raw)) for raw, want in CASES
            if (python_dates.parse(raw) or None) != (datetime.date.fromisoformat(want) if want else None)] == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_delivered_value_matches_python_reading(spark, data_root, folder):
    parsed = silver.parse_mixed_dates(spark, table_folder(data_root, folder))
    distinct = parsed.select("date_added", "parsed").distinct().collect()
    bad = [(r.date_added, r.parsed, python_dates.parse(r.date_added))
           for r in distinct if python_dates.parse(r.date_added) != r.parsed]
    assert bad == []


def test_session_time_zone_does_not_matter(spark):
    df = spark.createDataFrame(CASES, "raw string, want string")
    before = with_parsed_date(df, "raw", "got", as_text=True).collect()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        after = with_parsed_date(df, "raw", "got", as_text=True).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


_MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August",
                "September", "October", "November", "December"]


def _renderings(d: datetime.date) -> list[str]:
    name = _MONTH_NAMES[d.month - 1]
    return [
        f"{name} {d.day}, {d.year}", f"{name[:3]} {d.day}, {d.year}", f"{d.day} {name} {d.year}",
        f"{d.day:02d}-{name[:3]}-{d.year}", d.isoformat(), f"{d.year}/{d.month}/{d.day}",
        f"{d.year}{d.month:02d}{d.day:02d}", f"{d.isoformat()}T10:20:30+05:30",
        f"  {name.lower()} {d.day}th, {d.year}\t", f"{d.isoformat()} 23:59:59",
    ] + ([f"{d.month:02d}/{d.day:02d}/{d.year}"] if d.day > 12 or d.day == d.month else [])


@settings(max_examples=30, deadline=None)
@given(st.dates(min_value=datetime.date(1677, 9, 22), max_value=datetime.date(2262, 4, 11)))
def test_rendered_dates_parse_back(spark, d):
    texts = _renderings(d)
    df = spark.createDataFrame([(t,) for t in texts], "raw string")
    got = {r.raw: r.parsed for r in with_parsed_date(df, "raw", "parsed").collect()}
    assert all(v == d for v in got.values()), got


# Made-up fragments that combine into date-like and junk texts.
_TEXT = st.lists(
    st.sampled_from(list("0123456789-/.,: tTZz+\t\n\xa0　") + ["aug", "August", "SEPT", "jan", "Mon", "th",
                                                             "st", "2017", "13", "29", "02", "12:30", "+05:30"]),
    max_size=8,
).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), _TEXT), min_size=1, max_size=40))
def test_arbitrary_text_never_raises_and_cleaning_is_idempotent(spark, values):
    from strata.operators.clean import clean_silver

    df = spark.createDataFrame([(i, v, v) for i, v in enumerate(values)], "id bigint, date_added string, title string")
    once = clean_silver(df)
    twice = clean_silver(once)
    rows = once.collect()
    assert len(rows) == len(values)
    assert sorted(map(tuple, rows)) == sorted(map(tuple, twice.collect()))
    for r, v in zip(sorted(rows, key=lambda r: int(r.id)), values):
        expected = python_dates.parse(v)
        assert r.date_added == (expected.isoformat() if expected else "noIns")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sql_function_agrees_with_the_dataframe_parser(spark, data_root, folder):
    from strata.functions.sql import register_sql_functions

    register_sql_functions(spark)
    parsed = silver.parse_mixed_dates(spark, table_folder(data_root, folder)).select("date_added", "parsed")
    parsed.distinct().createOrReplaceTempView("parsed_dates")
    bad = spark.sql("SELECT date_added FROM parsed_dates "
                    "WHERE NOT (parsed <=> parse_title_date(date_added))").collect()
    assert bad == []
    cases = spark.createDataFrame(CASES, "raw string, want string")
    cases.createOrReplaceTempView("date_cases")
    got = spark.sql("SELECT raw, CAST(parse_title_date(raw) AS STRING) AS got, want FROM date_cases").collect()
    assert [(r.raw, r.got) for r in got if r.got != r.want] == []
