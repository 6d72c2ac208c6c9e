"""Missing-value rules, the sentinel fill and the silver cleaning."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from strata.functions.text import is_missing, replace_null_tokens, strip_unicode
from strata.jobs import silver
from strata.jobs.common import bronze_rows
from strata.operators.clean import clean_silver, fill_missing
from tests.compare import rows_of


def test_missing_flags(spark):
    # Made-up titles: blanks, whitespace that is not ASCII space, and token texts.
    values = [None, "", "   ", "\t", "\n", "\xa0", " x ", "None", "notIns"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r.m for r in df.select(is_missing("t", df.schema["t"].dataType).alias("m")).collect()]
    assert got == [True, True, True, False, False, False, False, False, False]


def test_strip_and_tokens(spark):
    df = spark.createDataFrame([("  a b　",), (None,), ("None",), (" nan ",), ("NONE",)], "t string")
    out = df.select(strip_unicode("t").alias("s"), replace_null_tokens(strip_unicode("t")).alias("r")).collect()
    assert [tuple(r) for r in out] == [("a b", "a b"), (None, "noIns"), ("None", "noIns"),
                                       ("nan", "noIns"), ("NONE", "NONE")]


def test_fill_types_and_names(spark):
    df = spark.createDataFrame(
        [(2020, float("nan"), None, [1], bytearray(b"x"), " a ", None),
         (None, 1.5, True, None, None, "", "v")],
        "year bigint, score double, flag boolean, tags array<int>, raw binary, `a.b` string, `a b` string",
    )
    out = fill_missing(df)
    assert out.columns == df.columns
    types = dict(out.dtypes)
    assert types["tags"] == "array<int>" and types["raw"] == "binary"
    rows = out.select("year", "score", "flag", "`a.b`", "`a b`").collect()
    assert [tuple(r) for r in rows] == [("2020", "notIns", "notIns", " a ", "notIns"),
                                        ("notIns", "1.5", "true", "notIns", "v")]


def test_fill_is_idempotent_and_keeps_rows(spark, odd_dir):
    a = spark.read.parquet(f"{odd_dir}/title_batch_a.parquet")
    once = fill_missing(a)
    twice = fill_missing(once)
    assert once.count() == a.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert all(t == "string" for _, t in once.dtypes)


def test_silver_laws(spark, odd_dir):
    bronze = bronze_rows(spark, odd_dir)
    clean = clean_silver(bronze)
    again = clean_silver(clean)
    assert clean.count() == bronze.count()
    assert clean.exceptAll(again).count() == 0
    nulls = clean.select([F.count_if(F.col(c).isNull()).alias(c) for c in clean.columns]).first()
    assert sum(nulls) == 0
    assert clean.where(F.col("date_added") == "notIns").count() == 0


def test_silver_table_matches_lazy_silver(spark, small_dir):
    written = silver.silver_clean(spark, small_dir)
    lazy = clean_silver(bronze_rows(spark, small_dir))
    assert rows_of(written) == rows_of(lazy)
    assert written.columns == lazy.columns


def test_rejected_dates_account_for_every_sentinel(spark, odd_dir):
    rejects = silver.date_rejects(spark, odd_dir)
    total = rejects.agg(F.sum("rows")).first()[0]
    sentinels = clean_silver(bronze_rows(spark, odd_dir)).where(F.col("date_added") == "noIns").count()
    assert total == sentinels
    assert not math.isnan(total)
