"""Rerunning a step gives the same tables: loads, merges, refreshes, layer setup and copies."""

from __future__ import annotations

import uuid

from strata.sources.landing import land_parquet
from strata.plans import bronze as bronze_plan
from strata.plans import layout
from strata.plans import silver as silver_plan
from tests.compare import rows_of


def _project(spark):
    name = f"rerun_{uuid.uuid4().hex[:10]}"
    for layer in ("bronze", "silver"):
        layout.create_layer(spark, name, layer)
    return name


def _paths(folder):
    return [f"{folder}/{n}.parquet" for n in ("title_batch_a", "title_batch_b", "title_batch_drift")]


def test_bronze_to_silver_twice(spark, small_dir):
    project = _project(spark)
    a, b, _ = _paths(small_dir)
    bronze, silver = layout.table_name(project, "bronze", "t"), layout.table_name(project, "silver", "t")
    first = rows_of(silver_plan.bronze_to_silver(spark, [a, b], bronze, silver))
    second = rows_of(silver_plan.bronze_to_silver(spark, [a, b], bronze, silver))
    assert first == second


def test_upsert_twice_and_append_twice(spark, small_dir):
    project = _project(spark)
    a, b, drift = _paths(small_dir)
    target = layout.table_name(project, "bronze", "t")
    bronze_plan.load_bronze(spark, [a], target)
    once = rows_of(bronze_plan.upsert_bronze(spark, b, target))
    assert rows_of(bronze_plan.upsert_bronze(spark, b, target)) == once

    other = layout.table_name(project, "bronze", "u")
    bronze_plan.load_bronze(spark, [a], other)
    appended = rows_of(bronze_plan.append_bronze(spark, b, other))
    assert rows_of(bronze_plan.append_bronze(spark, b, other)) == appended


def test_refresh_twice(spark, small_dir):
    project = _project(spark)
    a, b, _ = _paths(small_dir)
    bronze, silver = layout.table_name(project, "bronze", "t"), layout.table_name(project, "silver", "t")
    bronze_plan.load_bronze(spark, [a], bronze)
    silver_plan.build_silver(spark, bronze, silver)
    bronze_plan.append_bronze(spark, b, bronze)
    once = rows_of(silver_plan.refresh_silver(spark, bronze, silver))
    assert rows_of(silver_plan.refresh_silver(spark, bronze, silver)) == once


def test_layer_setup_twice(spark, small_dir):
    plan = spark.read.parquet(f"{small_dir}/layer_plan.parquet")
    first = rows_of(layout.setup_from_plan(spark, plan))
    assert rows_of(layout.setup_from_plan(spark, plan)) == first


def test_landing_copy_twice(spark, small_dir):
    project = _project(spark)
    batch = spark.read.parquet(_paths(small_dir)[0])
    first = land_parquet(batch, project, "title_batch_a")
    once = rows_of(first)
    assert rows_of(land_parquet(batch, project, "title_batch_a")) == once == rows_of(batch) == rows_of(first)
    assert land_parquet(batch.limit(0), project, "title_batch_a").count() == 0
