"""Projects and their layer schemas (raw, bronze, silver, gold).

Stock Spark has a two-level catalog (schema.table), so a project's layer is
the schema ``<project>__<layer>``.  Project names must match
``[a-z][a-z0-9]*(_[a-z0-9]+)*``, which never contains a double underscore, so
the split back into project and layer is unambiguous and one project's
schemas can never be mistaken for another's (``shop`` vs ``shop_eu``).

Everything here is catalog metadata: statements are issued from the driver and
no table data is read.  Names and comments are bound as SQL parameters, never
pasted into SQL text.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The layers a project may have.
LAYERS = ("raw", "bronze", "silver", "gold")

# Valid project (and layer) names.
NAME_PATTERN = r"[a-z][a-z0-9]*(?:_[a-z0-9]+)*"
_NAME = re.compile(NAME_PATTERN)
_SEPARATOR = "__"
_HAS_COMMENT = "strata.has_comment"

LAYER_SCHEMA = "project string, layer string"
LAYER_COMMENT_SCHEMA = "project string, layer string, comment string"


def valid_project(name: str | None) -> bool:
    return name is not None and _NAME.fullmatch(name) is not None


def valid_layer(name: str | None) -> bool:
    return name in LAYERS


def schema_name(project: str, layer: str) -> str:
    """Schema that holds ``layer`` of ``project``; rejects invalid names."""
    if not valid_project(project):
        raise ValueError(f"invalid project name: {project!r}")
    if not valid_layer(layer):
        raise ValueError(f"invalid layer: {layer!r}; expected one of {LAYERS}")
    return f"{project}{_SEPARATOR}{layer}"


def table_name(project: str, layer: str, table: str) -> str:
    return f"{schema_name(project, layer)}.{table}"


def project_is_valid(c: Column) -> Column:
    """Column test of a project name (null is invalid); mirrors :func:`valid_project`."""
    return F.coalesce(c.rlike("^" + NAME_PATTERN + r"\z"), F.lit(False))


def layer_is_valid(c: Column) -> Column:
    return F.coalesce(c.isin(*LAYERS), F.lit(False))


def plan_rejects(plan: DataFrame) -> DataFrame:
    """Requests whose project or layer name is invalid, with a flag for each part."""
    bad_project = ~project_is_valid(F.col("project"))
    bad_layer = ~layer_is_valid(F.col("layer"))
    return plan.select(
        "plan_id", bad_project.alias("bad_project"), bad_layer.alias("bad_layer")
    ).where(F.col("bad_project") | F.col("bad_layer"))


def valid_requests(plan: DataFrame) -> DataFrame:
    """Distinct valid ``(project, layer)`` requests; the lowest ``plan_id``'s comment wins."""
    ok = plan.where(project_is_valid(F.col("project")) & layer_is_valid(F.col("layer")))
    first = F.min(F.struct("plan_id", "comment"))
    return ok.groupBy("project", "layer").agg(first["comment"].alias("comment"))


def create_layer(spark: SparkSession, project: str, layer: str, comment: str | None = None,
                 location: str | None = None) -> None:
    """Create one layer schema if absent (an existing one, and its comment, is kept)."""
    name = schema_name(project, layer)
    sql = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)"
    args: dict[str, str] = {"name": name}
    if comment is not None:
        sql += " COMMENT :comment"
        args["comment"] = comment
    if location is not None:
        sql += " LOCATION :location"
        args["location"] = f"{location.rstrip('/')}/{name}"
    sql += f" WITH DBPROPERTIES ('{_HAS_COMMENT}' = '{'true' if comment is not None else 'false'}')"
    spark.sql(sql, args=args)


def create_layers(spark: SparkSession, requests: list[tuple[str, str, str | None]],
                  location: str | None = None) -> None:
    """Create every requested layer; all names are checked before anything is created."""
    for project, layer, _ in requests:
        schema_name(project, layer)
    for project, layer, comment in requests:
        create_layer(spark, project, layer, comment, location)


def setup_from_plan(spark: SparkSession, plan: DataFrame, location: str | None = None) -> DataFrame:
    """Create the layers requested by a plan table and list what exists for its projects.

    The plan is a small request table (one row per layer request); its valid
    distinct requests are collected to issue the DDL, which only the driver can do.
    """
    requests = [(r["project"], r["layer"], r["comment"]) for r in valid_requests(plan).collect()]
    create_layers(spark, requests, location)
    projects = sorted({p for p, _, _ in requests})
    return list_layers(spark, projects, with_comments=True)


def _layer_schemas(spark: SparkSession) -> list[tuple[str, str, str, str]]:
    """``(project, layer, schema, description)`` of every layer schema."""
    out = []
    for db in spark.catalog.listDatabases():
        project, sep, layer = db.name.partition(_SEPARATOR)
        if sep and valid_project(project) and valid_layer(layer):
            out.append((project, layer, db.name, db.description))
    return out


def _comment_of(spark: SparkSession, schema: str, description: str | None) -> str | None:
    """The schema's comment; only an empty description needs a look at whether one was given."""
    if description:
        return description
    info = {r["info_name"]: r["info_value"]
            for r in spark.sql("DESCRIBE SCHEMA EXTENDED IDENTIFIER(:n)", args={"n": schema}).collect()}
    if f"({_HAS_COMMENT},false)" in (info.get("Properties") or ""):
        return None
    return info.get("Comment")


def list_layers(spark: SparkSession, projects: list[str] | str | None = None,
                with_comments: bool = False) -> DataFrame:
    """Layers that exist, optionally only for the named projects (exact names)."""
    if isinstance(projects, str):
        projects = [projects]
    wanted = None if projects is None else set(projects)
    rows = []
    for project, layer, schema, description in _layer_schemas(spark):
        if wanted is not None and project not in wanted:
            continue
        rows.append((project, layer, _comment_of(spark, schema, description)) if with_comments else (project, layer))
    return spark.createDataFrame(rows, LAYER_COMMENT_SCHEMA if with_comments else LAYER_SCHEMA)


def project_exists(spark: SparkSession, project: str) -> bool:
    """A project exists while it has at least one layer schema."""
    return any(p == project for p, _, _, _ in _layer_schemas(spark))


def drop_project(spark: SparkSession, project: str) -> None:
    """Drop every layer of ``project`` with all its tables; absent projects are fine.

    Layers are matched by exact project name, so ``shop_eu`` survives dropping ``shop``.
    All tables leave the catalog, those that other tools made too.  Their files stay.
    """
    schemas = [schema for p, _, schema, _ in _layer_schemas(spark) if p == project]
    for schema in schemas:
        _keep_files(spark, schema)
    for schema in schemas:
        spark.sql("DROP SCHEMA IF EXISTS IDENTIFIER(:n) CASCADE", args={"n": schema})


def _keep_files(spark: SparkSession, schema: str) -> None:
    """Point a schema and its managed tables at folders that don't exist, as their own would be deleted with them."""
    managed = [f"`{schema}`.`{t.name}`" for t in spark.catalog.listTables(schema) if t.tableType == "MANAGED"]
    nowhere = f"{spark.catalog.getDatabase(schema).locationUri.rstrip('/')}-dropped-{uuid.uuid4().hex}"
    try:
        spark.sql(f"ALTER SCHEMA `{schema}` SET LOCATION '{nowhere}'")
    except PySparkException as error:  # older Hive catalogs can't
        if managed:
            raise ValueError(f"this catalog would delete the files of {', '.join(managed)}; drop them first") from error
    for i, table in enumerate(managed):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{nowhere}/{i}'")


@contextmanager
def use_layer(spark: SparkSession, project: str, layer: str) -> Iterator[str]:
    """Resolve unqualified table names in one layer; the previous schema is restored on exit."""
    previous = spark.catalog.currentDatabase()
    target = schema_name(project, layer)
    spark.catalog.setCurrentDatabase(target)
    try:
        yield target
    finally:
        spark.catalog.setCurrentDatabase(previous)
