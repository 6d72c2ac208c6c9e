"""Jobs that organise layer schemas from the ``layer_plan`` request table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.jobs.common import BATCH_A, LAYER_PLAN, read
from strata.plans import layout
from strata.plans.layout import table_name
from strata.sources.tables import overwrite_table

_VALID = (
    "regexp_full_match(project, '[a-z][a-z0-9]*(_[a-z0-9]+)*') "
    "AND layer IN ('raw', 'bronze', 'silver', 'gold')"
)

LAYER_PLAN_REJECTS_SQL = """
SELECT plan_id,
       NOT coalesce(regexp_full_match(project, '[a-z][a-z0-9]*(_[a-z0-9]+)*'), false) AS bad_project,
       NOT coalesce(layer IN ('raw', 'bronze', 'silver', 'gold'), false) AS bad_layer
FROM layer_plan
WHERE NOT coalesce(regexp_full_match(project, '[a-z][a-z0-9]*(_[a-z0-9]+)*'), false)
   OR NOT coalesce(layer IN ('raw', 'bronze', 'silver', 'gold'), false)
"""


def layer_plan_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of the layer plan refused for an invalid project or layer name."""
    return layout.plan_rejects(read(spark, data_dir, LAYER_PLAN))


LAYER_SETUP_SQL = f"""
SELECT project, layer, arg_min(comment, plan_id) AS comment
FROM layer_plan WHERE {_VALID}
GROUP BY project, layer
"""


def layer_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the valid requested layers and list the layers of the requested projects."""
    return layout.setup_from_plan(spark, read(spark, data_dir, LAYER_PLAN))


LAYER_LISTING_SQL = f"SELECT DISTINCT project, layer FROM layer_plan WHERE {_VALID}"


def _plan_projects(spark: SparkSession, plan: DataFrame) -> list[str]:
    return sorted({r["project"] for r in layout.valid_requests(plan).select("project").collect()})


def layer_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layers that exist for the projects of valid requests (one catalog listing)."""
    plan = read(spark, data_dir, LAYER_PLAN)
    layout.setup_from_plan(spark, plan)
    projects = _plan_projects(spark, plan)
    listed = layout.list_layers(spark, projects)
    present = {r["project"] for r in listed.collect()}
    missing = [p for p in projects if p not in present]
    if missing:
        raise RuntimeError(f"projects without layers after setup: {missing}")
    return listed


LAYER_TEARDOWN_SQL = f"""
SELECT DISTINCT project, layer FROM layer_plan WHERE {_VALID} AND project <> 'shop'
"""


def layer_teardown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the plan's layers, write a bronze table into shop, then drop project shop."""
    plan = read(spark, data_dir, LAYER_PLAN)
    layout.setup_from_plan(spark, plan)
    overwrite_table(read(spark, data_dir, BATCH_A), table_name("shop", "bronze", "titles"))
    layout.drop_project(spark, "shop")
    if layout.project_exists(spark, "shop"):
        raise RuntimeError("project shop should be gone")
    return layout.list_layers(spark, _plan_projects(spark, plan))
