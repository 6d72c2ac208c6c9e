"""Layer tables: safe replacement, idempotent appends, batch bookkeeping."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import bronze as bronze_plan
from strata.plans import silver as silver_plan
from strata.plans.layout import create_layer, table_name
from strata.sources.tables import (
    append_batches,
    batch_folders,
    drop_table,
    loaded_batches,
    overwrite_table,
    replace_batches,
)


@pytest.fixture()
def project(spark):
    import uuid

    name = f"t_{uuid.uuid4().hex[:10]}"
    for layer in ("bronze", "silver"):
        create_layer(spark, name, layer)
    return name


def _failing(df):
    return df.where(F.when(F.col("id") == 3, F.raise_error(F.lit("made-up failure"))).otherwise(F.lit(True)))


def test_failed_replacement_keeps_previous_rows(spark, project):
    name = table_name(project, "bronze", "t")
    overwrite_table(spark.createDataFrame([(1, "a")], "id bigint, v string"), name)
    with pytest.raises(Exception):
        overwrite_table(_failing(spark.range(5).withColumn("w", F.lit(1))), name)
    assert [tuple(r) for r in spark.read.table(name).collect()] == [(1, "a")]
    before = spark.read.table(name)
    replaced = overwrite_table(spark.range(2).withColumn("w", F.lit(1)), name)
    assert replaced.columns == ["id", "w"] and replaced.count() == 2
    assert [tuple(r) for r in before.collect()] == [(1, "a")]  # readers of a replaced table can finish
    overwrite_table(spark.range(1), name)
    tables = [r.tableName for r in spark.sql(f"SHOW TABLES IN {project}__bronze").collect()]
    assert len([t for t in tables if t.startswith("t__v")]) == 2  # the current version and the one before


def test_other_tables_survive_a_replacement(spark, project, tmp_path):
    schema = f"{project}__bronze"
    overwrite_table(spark.range(2), f"{schema}.titles__vip")
    spark.range(4).write.option("path", str(tmp_path / "verified")).saveAsTable(f"{schema}.titles__verified")
    spark.range(5).write.option("path", str(tmp_path / "other")).saveAsTable(f"{schema}.titles__v{'0' * 16}")
    for rows in range(4):
        overwrite_table(spark.range(rows), f"{schema}.titles")
    drop_table(spark, f"{schema}.titles")
    assert spark.read.table(f"{schema}.titles__vip").count() == 2
    assert spark.read.table(f"{schema}.titles__verified").count() == 4
    assert spark.read.table(f"{schema}.titles__v{'0' * 16}").count() == 5


def test_names_in_other_catalogs_are_refused(spark, project):
    assert overwrite_table(spark.range(2), f"spark_catalog.{project}__bronze.t").count() == 2
    with pytest.raises(ValueError, match="spark_catalog"):
        overwrite_table(spark.range(2), f"lake.{project}__bronze.t")


def test_appends_are_idempotent(spark, project):
    name = table_name(project, "bronze", "t")
    schema = "id bigint, v string"
    one = spark.createDataFrame([(1, "a"), (1, "a")], schema)
    two = spark.createDataFrame([("b", 2)], "v string, id int")
    replace_batches(spark, name, {"one": one}, one)
    append_batches(spark, name, {"two": two})
    append_batches(spark, name, {"two": two})
    rows = sorted(tuple(r) for r in spark.read.table(name).collect())
    assert rows == [(1, "a"), (1, "a"), (2, "b")]
    assert loaded_batches(spark, name) == ["one", "two"]
    with pytest.raises(Exception):
        append_batches(spark, name, {"three": _failing(spark.range(5).select("id", F.lit("x").alias("v")))})
    assert sorted(tuple(r) for r in spark.read.table(name).collect()) == rows
    assert loaded_batches(spark, name) == ["one", "two"]


def test_bronze_rerun_and_rejected_load(spark, project, small_dir):
    name = table_name(project, "bronze", "titles")
    a, b, drift = (f"{small_dir}/{n}.parquet" for n in ("title_batch_a", "title_batch_b", "title_batch_drift"))
    first = bronze_plan.load_bronze(spark, [a], name).count()
    with pytest.raises(ValueError, match="Title"):
        bronze_plan.load_bronze(spark, [a, drift], name)
    assert spark.read.table(name).count() == first
    both = bronze_plan.load_bronze(spark, [a, b], name).count()
    assert bronze_plan.load_bronze(spark, [a, b], name).count() == both
    assert dict(spark.read.table(name).dtypes)["release_year"] == "bigint"


def test_incremental_silver_cleans_only_new_batches(spark, project, small_dir):
    bronze = table_name(project, "bronze", "titles")
    silver = table_name(project, "silver", "titles")
    a, b = (f"{small_dir}/{n}.parquet" for n in ("title_batch_a", "title_batch_b"))
    bronze_plan.load_bronze(spark, [a], bronze)
    silver_plan.build_silver(spark, bronze, silver)
    bronze_plan.append_bronze(spark, b, bronze)
    refreshed = silver_plan.refresh_silver(spark, bronze, silver)
    full = silver_plan.silver_rows(spark.read.table(bronze))
    assert refreshed.exceptAll(full).count() == 0 and full.exceptAll(refreshed).count() == 0
    assert [b.rsplit("-", 1)[0] for b in loaded_batches(spark, silver)] == ["title_batch_a", "title_batch_b"]


def test_drop_table_removes_view_and_physical_table(spark, project):
    name = table_name(project, "bronze", "gone")
    overwrite_table(spark.range(3), name)
    drop_table(spark, name)
    drop_table(spark, name)
    left = [r.tableName for r in spark.sql(f"SHOW TABLES IN {project}__bronze").collect()]
    assert not [t for t in left if t.startswith("gone")]


def test_deliveries_that_share_a_file_name_are_both_loaded(spark, project, tmp_path):
    table = table_name(project, "bronze", "titles")
    for month, value in (("2024-01", 1), ("2024-02", 2)):
        path = str(tmp_path / month / "titles.parquet")
        spark.createDataFrame([(value,)], "id bigint").write.parquet(path)
        bronze_plan.append_bronze(spark, path, table)
        bronze_plan.append_bronze(spark, path, table)
    assert sorted(r.id for r in spark.read.table(table).collect()) == [1, 2]


def test_silver_follows_an_upsert_and_a_plain_table(spark, project, tmp_path):
    bronze, silver = table_name(project, "bronze", "t"), table_name(project, "silver", "t")
    old, new = str(tmp_path / "old.parquet"), str(tmp_path / "new.parquet")
    schema = "id bigint, date_added string"
    spark.createDataFrame([(1, "2017"), (2, "2018")], schema).write.parquet(old)
    spark.createDataFrame([(2, "2019")], schema).write.parquet(new)
    bronze_plan.load_bronze(spark, [old], bronze)
    silver_plan.refresh_silver(spark, bronze, silver)
    bronze_plan.upsert_bronze(spark, new, bronze)
    rows = silver_plan.refresh_silver(spark, bronze, silver).collect()
    assert sorted(tuple(r) for r in rows) == [("1", "2017-01-01"), ("2", "2019-01-01")]
    overwrite_table(spark.createDataFrame([(3, "2020")], schema), bronze)
    for _ in range(2):
        assert [r.id for r in silver_plan.refresh_silver(spark, bronze, silver).collect()] == ["3"]


def test_an_append_never_narrows_values(spark, project, tmp_path):
    table = table_name(project, "bronze", "years")
    whole, broken = str(tmp_path / "whole.parquet"), str(tmp_path / "broken.parquet")
    spark.createDataFrame([(2019,)], "year bigint").write.parquet(whole)
    spark.createDataFrame([(2019.75,)], "year double").write.parquet(broken)
    bronze_plan.append_bronze(spark, whole, table)
    with pytest.raises(ValueError, match="year"):
        bronze_plan.append_bronze(spark, broken, table)
    assert [r.year for r in spark.read.table(f"spark_catalog.{table}").collect()] == [2019]


def test_replacing_a_plain_table_or_view(spark, project):
    plain = table_name(project, "bronze", "plain")
    spark.range(2).write.saveAsTable(plain)
    assert overwrite_table(spark.range(5), plain).count() == 5
    kept = [r.tableName for r in spark.sql(f"SHOW TABLES IN {project}__bronze LIKE 'plain__before*'").collect()]
    assert spark.read.table(f"{project}__bronze.{kept[0]}").count() == 2
    view = table_name(project, "bronze", "someview")
    spark.sql(f"CREATE VIEW {view} AS SELECT 1 AS id")
    assert overwrite_table(spark.range(3), view).count() == 3


def _delivery(spark, tmp_path, name, rows):
    path = str(tmp_path / f"{name}.parquet")
    spark.createDataFrame(rows, "id bigint, date_added string").write.parquet(path)
    return path


def _rows(spark, table):
    return sorted(tuple(r) for r in spark.read.table(table).collect())


def test_an_upsert_rewrites_only_batches_that_hold_its_ids(spark, project, tmp_path):
    table = table_name(project, "bronze", "t")
    one, two, new = (_delivery(spark, tmp_path, n, rows) for n, rows in
                     {"one": [(1, "a"), (1, "b")], "two": [(2, "a"), (None, "n")], "new": [(1, "c"), (1, "c")]}.items())
    bronze_plan.load_bronze(spark, [one, two], table)
    before = batch_folders(spark, table)
    failing = str(tmp_path / "broken.parquet")
    spark.createDataFrame([(1, "a", 1)], "id bigint, date_added string, more int").write.parquet(failing)
    with pytest.raises(ValueError, match="more"):
        bronze_plan.upsert_bronze(spark, failing, table)
    assert batch_folders(spark, table) == before
    for _ in range(2):
        bronze_plan.upsert_bronze(spark, new, table)
        assert spark.read.table(table).where("id = 1").count() == 2 and spark.read.table(table).count() == 4
    after = batch_folders(spark, table)
    kept = {b for b in before if after[b] == before[b]}
    assert [b.rsplit("-", 1)[0] for b in kept] == ["two"]
    # Batch one has no rows left, but it is still loaded.
    bronze_plan.append_bronze(spark, one, table)
    assert spark.read.table(table).count() == 4


def test_a_withdrawn_batch_leaves_other_rows_and_can_return(spark, project, tmp_path):
    bronze, silver = table_name(project, "bronze", "t"), table_name(project, "silver", "t")
    good, faulty = _delivery(spark, tmp_path, "good", [(1, "2017"), (1, "2017")]), _delivery(spark, tmp_path, "faulty", [(1, "2017")])
    silver_plan.bronze_to_silver(spark, [good, faulty], bronze, silver)
    start = _rows(spark, bronze), _rows(spark, silver)
    for _ in range(2):
        bronze_plan.withdraw_delivery(spark, faulty, bronze, silver)
        assert _rows(spark, bronze) == [(1, "2017")] * 2 and _rows(spark, silver) == [("1", "2017-01-01")] * 2
    bronze_plan.append_bronze(spark, faulty, bronze)
    silver_plan.refresh_silver(spark, bronze, silver)
    assert (_rows(spark, bronze), _rows(spark, silver)) == start
    bronze_plan.withdraw_batches(spark, bronze, loaded_batches(spark, bronze)[:1])
    assert silver_plan.refresh_silver(spark, bronze, silver).count() == spark.read.table(bronze).count()
