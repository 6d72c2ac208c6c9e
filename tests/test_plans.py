"""Physical plans: the properties that keep the jobs cheap on large tables."""

from __future__ import annotations

import contextlib
import io
import uuid

from pyspark.sql import functions as F

from strata.jobs import bronze as bronze_jobs
from strata.jobs import silver as silver_jobs
from strata.jobs.common import bronze_rows
from strata.plans import bronze as bronze_plan
from strata.plans import layout
from strata.plans.silver import build_silver, silver_rows
from strata.sources.tables import physical_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_cleaning_is_one_codegen_stage_without_shuffle_or_python(spark, small_dir):
    plan = _plan(silver_rows(bronze_rows(spark, small_dir)))
    assert "Exchange" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_reports_read_only_the_columns_they_use(spark, small_dir):
    plan = _plan(silver_jobs.date_added_monthly_counts(spark, small_dir))
    for line in plan.splitlines():
        if "FileScan parquet" in line:
            schema = line.split("ReadSchema: ")[1]
            assert set(schema[len("struct<"):-1].split(",")) <= {"id:bigint", "date_added:string"}, schema


def test_filters_on_a_stored_layer_reach_the_scan(spark, small_dir):
    project = f"plan_{uuid.uuid4().hex[:10]}"
    for layer in ("bronze", "silver"):
        layout.create_layer(spark, project, layer)
    bronze = layout.table_name(project, "bronze", "t")
    silver = layout.table_name(project, "silver", "t")
    bronze_plan.load_bronze(spark, [f"{small_dir}/title_batch_a.parquet", f"{small_dir}/title_batch_b.parquet"], bronze)
    build_silver(spark, bronze, silver)
    plan = _plan(spark.read.table(silver).where(F.col("date_added") == "noIns"))
    assert "PushedFilters: [IsNotNull(date_added), EqualTo(date_added,noIns)]" in plan
    one_batch = physical_table(spark, bronze).where(F.col("_batch") == "title_batch_b")
    assert "PartitionFilters: [isnotnull(_batch" in _plan(one_batch)


def test_union_of_batches_needs_no_shuffle(spark, small_dir):
    assert "Exchange" not in _plan(bronze_rows(spark, small_dir))


def test_a_filter_on_cleaned_dates_does_not_repeat_the_parser(spark, small_dir):
    parses = _plan(silver_rows(bronze_rows(spark, small_dir))).count("regexp_replace")
    assert _plan(silver_jobs.filter_sentinel(spark, small_dir)).count("regexp_replace") <= parses


def test_date_reports_parse_each_distinct_text_once(spark, small_dir):
    cleaning = _plan(silver_rows(bronze_rows(spark, small_dir))).count("regexp_replace")
    for report in (silver_jobs.distinct_clean_dates, silver_jobs.date_rejects):
        assert _plan(report(spark, small_dir)).count("regexp_replace") <= cleaning


def test_bucketed_tables_merge_without_a_shuffle(spark, small_dir):
    project = f"plan_{uuid.uuid4().hex[:10]}"
    plan = _plan(bronze_jobs.bucketed_title_merge(spark, small_dir, project, buckets=4))
    assert plan.count("SortMergeJoin") == 3 and "Exchange" not in plan


def test_a_census_reads_footers_only(spark, small_dir):
    plan = _plan(bronze_jobs.layer_census(spark, small_dir, f"plan_{uuid.uuid4().hex[:10]}"))
    assert "PushedAggregation: [COUNT(*), COUNT(id)" in plan
