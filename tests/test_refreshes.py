"""Refreshes that report, that are restored, and that take in drifted deliveries."""

from __future__ import annotations

import uuid

import pytest

from strata.operators.subtotals import titles_by_country_and_genre
from strata.plans import bronze as bronze_plan
from strata.plans import silver as silver_plan
from strata.plans.audit import audited_refresh
from strata.plans.layout import create_layer, table_name
from strata.sources.tables import BATCH_COLUMN, batch_folders, forget_run, physical_table, record_run, recorded_runs, restore_run
from tests.compare import rows_of

SCHEMA = "id bigint, title string, date_added string"


@pytest.fixture()
def tables(spark):
    project = f"t_{uuid.uuid4().hex[:10]}"
    for layer in ("bronze", "silver"):
        create_layer(spark, project, layer)
    return [table_name(project, layer, "titles") for layer in ("bronze", "silver")]


@pytest.fixture()
def deliver(spark, tmp_path):
    def write(name, rows, schema=SCHEMA, mode="error"):
        path = str(tmp_path / f"{name}.parquet")
        spark.createDataFrame(rows, schema).write.mode(mode).parquet(path)
        return path

    return write


def _held(spark, tables):
    return [rows_of(spark.read.table(t)) for t in tables]


def test_the_report_equals_a_later_count(spark, tables, deliver):
    paths = [deliver("one", [(1, None, "2017"), (1, None, "2017"), (2, "notIns", "?"), (3, "  ", None)]), deliver("none", [])]
    for _ in range(2):
        report = {tuple(r)[:2]: tuple(r)[2:] for r in audited_refresh(spark, paths, *tables).collect()}
        assert report == {("one", "id"): (4, 0, 0), ("one", "title"): (4, 2, 4), ("one", "date_added"): (4, 1, 2),
                          **{("none", c): (0, 0, 0) for c in ("id", "title", "date_added")}}
    silver = physical_table(spark, tables[1]).where(f"{BATCH_COLUMN} like 'one-%'")
    assert silver.count() == 4 and silver.where("title = 'notIns'").count() == 4 and silver.where("date_added = 'noIns'").count() == 2


def test_an_earlier_run_comes_back(spark, tables, deliver):
    a, b = deliver("a", [(1, "x", "2017")]), deliver("b", [(2, "y", "2018"), (2, "y", "2018")])
    held = {}
    for run, paths in {"one": [a], "two": [a, b], "three": [b]}.items():
        silver_plan.bronze_to_silver(spark, paths, *tables, run=run)
        held[run] = _held(spark, tables)
    deliver("a", [(9, "changed", None)], mode="overwrite")
    assert recorded_runs(spark, tables) == ["one", "three", "two"]
    for run in ("two", "two", "three", "one"):
        restore_run(spark, run, tables)
        assert _held(spark, tables) == held[run]
    with pytest.raises(ValueError, match="four"):
        restore_run(spark, "four", tables)
    assert _held(spark, tables) == held["one"]
    # A later append leaves what the run left as it was.
    bronze_plan.append_bronze(spark, b, tables[0])
    silver_plan.refresh_silver(spark, *tables)
    assert _held(spark, tables) == held["two"]
    restore_run(spark, "one", tables)
    assert _held(spark, tables) == held["one"]


def test_a_stopped_restore_is_rerun_and_runs_are_forgotten(spark, tables, deliver):
    a, b = deliver("a", [(1, "x", "2017")]), deliver("b", [(2, "y", "2018")])
    silver_plan.bronze_to_silver(spark, [a], *tables, run="one")
    before = _held(spark, tables)
    silver_plan.bronze_to_silver(spark, [b], *tables)
    record_run(spark, "half", tables[:1])
    assert recorded_runs(spark, tables) == ["one"]
    restore_run(spark, "one", tables[:1])  # as if stopped before silver
    restore_run(spark, "one", tables)
    assert _held(spark, tables) == before
    forget_run(spark, "one", tables)
    assert recorded_runs(spark, tables) == []


def test_only_rewritten_batches_are_cleaned_again(spark, tables, deliver):
    a, b, new = deliver("a", [(1, "x", "2017")]), deliver("b", [(2, "y", "2018")]), deliver("new", [(2, "z", "2019")])
    silver_plan.bronze_to_silver(spark, [a, b], *tables)
    before = batch_folders(spark, tables[1])
    bronze_plan.upsert_bronze(spark, new, tables[0])
    assert rows_of(silver_plan.refresh_silver(spark, *tables)) == [("1", "x", "2017-01-01"), ("2", "z", "2019-01-01")]
    after = batch_folders(spark, tables[1])
    assert [k.rsplit("-", 1)[0] for k in before if after[k] == before[k]] == ["a"]


def test_a_title_counts_once_in_each_subtotal(spark):
    rows = [("Peru, Chile,Peru", "Drama,Crime"), ("Chile", "notIns"), (" , ", "Drama"), ("notIns", "notIns")]
    counts = rows_of(titles_by_country_and_genre(spark.createDataFrame(rows, "country string, listed_in string")))
    found = {r[:3]: r[3] for r in counts}
    assert len(found) == len(counts) == 7 + 3 + 3 + 1
    assert found["all", None, None] == 4
    assert {k[1]: n for k, n in found.items() if k[0] == "country"} == {"Peru": 1, "Chile": 2, None: 2}
    assert {k[2]: n for k, n in found.items() if k[0] == "genre"} == {"Drama": 2, "Crime": 1, None: 2}
    assert found["country_genre", None, None] == found["country_genre", "Chile", None] == 1
    none = titles_by_country_and_genre(spark.createDataFrame([], "country string, listed_in string"))
    assert rows_of(none) == [("all", None, None, 0)]
