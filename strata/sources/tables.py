"""Layer tables that are replaced safely, changed batch by batch and restored.

A layer table ``db.name`` is a view over a version table ``db.name__v<id>``.
All rows are written to new folders first; only then does the catalog name
them.  A version never changes once it is made.  So:

* a write that fails or is stopped never touches the rows that readers see;
* nothing is renamed or copied, which matters on object stores where a rename
  is a full copy; each change is one catalog update;
* versions share the folders of batches that did not change;
* an earlier version can be made current again.

A table written by batch is partitioned by the hidden column ``_batch``, with
one folder for each batch.  The version's properties name these folders, and
for a table made from another one also the folder that each batch was made from.
The view never shows ``_batch``.

Version tables are external: dropping one removes its catalog entry and no
file.  Kept in the catalog are the current version, the one before it, so that
readers of a table that was just replaced can finish, and those that a run was
recorded for.  Rows lie under ``layer_data`` beside the schema's own folder; what
no version names any more is left to the storage's retention rules
(:func:`batch_folders` lists what is in use).

The swap assumes one writer per table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.batches import check_batch_id

BATCH_COLUMN = "_batch"
VERSION_PROPERTY = "strata.version"  # of a layer table: its version table
OWNER_PROPERTY = "strata.version_of"  # of a version table: its layer table
FOLDER_PROPERTY = "strata.folder."  # and a batch: where its rows lie
SOURCE_PROPERTY = "strata.source."  # and a batch: the folder it was made from
RUN_PROPERTY = "strata.run."  # and a run, of a layer table: the version that the run left
_VERSION_MARK = "__v"


def quote(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"


def _text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def split_name(spark: SparkSession, name: str) -> tuple[str, str]:
    """``db.table`` parts of a table name; a bare name uses the current database.

    The name of the session catalog may stand before both.  Other catalogs are
    refused: layer tables are views, which only the session catalog keeps.
    """
    parts = name.replace("`", "").split(".")
    if len(parts) > 2 and (len(parts) > 3 or parts[0] != "spark_catalog"):
        raise ValueError(f"{name} is not in spark_catalog, the only catalog that can hold layer tables")
    return parts[-2] if len(parts) > 1 else spark.catalog.currentDatabase(), parts[-1]


def full_name(db: str, table: str) -> str:
    return f"{quote(db)}.{quote(table)}"


def _properties(spark: SparkSession, db: str, table: str) -> dict[str, str]:
    """Properties of a table or view; none if it does not exist."""
    if not spark.catalog.tableExists(full_name(db, table)):
        return {}
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {full_name(db, table)}").collect()}


def _listed(properties: Mapping[str, str]) -> str:
    return ", ".join(f"{_text(k)} = {_text(v)}" for k, v in properties.items())


def _under(properties: Mapping[str, str], prefix: str) -> dict[str, str]:
    return {k.removeprefix(prefix): v for k, v in properties.items() if k.startswith(prefix)}


def current_version(spark: SparkSession, name: str) -> str | None:
    """Version table behind layer table ``name``, or None when there is none."""
    return _properties(spark, *split_name(spark, name)).get(VERSION_PROPERTY)


def _new_version(table: str) -> str:
    return f"{table}{_VERSION_MARK}{uuid.uuid4().hex[:16]}"


def _new_folder(spark: SparkSession, db: str, table: str) -> str:
    """A new folder for rows of ``db.table``, outside the schema's own folder, which goes with the schema."""
    location = spark.catalog.getDatabase(quote(db)).locationUri.rstrip("/")
    parent = location if db == "default" else location.rsplit("/", 1)[0]
    return f"{parent}/layer_data/{db}/{table}/{uuid.uuid4().hex}"


def _publish(spark: SparkSession, db: str, table: str, version: str) -> DataFrame:
    """Point view ``db.table`` at ``version`` and read it; versions that nothing needs leave the catalog."""
    held = _properties(spark, db, table)
    previous = held.get(VERSION_PROPERTY)
    runs = {k: v for k, v in held.items() if k.startswith(RUN_PROPERTY)}
    target = full_name(db, table)
    if previous is None and spark.catalog.tableExists(target):
        # A plain table or view has this name.  A table keeps its rows under another one.
        if spark.catalog.getTable(target).tableType == "VIEW":
            spark.sql(f"DROP VIEW {target}")
        else:
            spark.sql(f"ALTER TABLE {target} RENAME TO {full_name(db, f'{table}__before_{uuid.uuid4().hex[:8]}')}")
    columns = ", ".join(quote(c) for c in spark.read.table(full_name(db, version)).columns if c != BATCH_COLUMN)
    spark.sql(
        f"CREATE OR REPLACE VIEW {target} TBLPROPERTIES ({_listed({VERSION_PROPERTY: version} | runs)}) "
        f"AS SELECT {columns} FROM {full_name(db, version)}"
    )
    _forget_versions(spark, db, table, keep={version, previous, *runs.values()})
    return spark.read.table(target)


def _forget_versions(spark: SparkSession, db: str, table: str, keep: set[str | None]) -> None:
    """Drop the catalog entries of other versions of ``db.table``; files stay, and so does any table not made here."""
    own = re.compile(re.escape(table + _VERSION_MARK) + "[0-9a-f]{16}")
    for row in spark.sql(f"SHOW TABLES IN {quote(db)} LIKE {_text(table + _VERSION_MARK + '*')}").collect():
        name = row.tableName
        if name not in keep and own.fullmatch(name) and _properties(spark, db, name).get(OWNER_PROPERTY) == table:
            spark.sql(f"DROP TABLE IF EXISTS {full_name(db, name)}")


def overwrite_table(df: DataFrame, name: str, *, bucket_by: str | None = None, buckets: int = 200,
                    format: str = "parquet") -> DataFrame:
    """Replace all rows and the schema of layer table ``name`` with ``df``.

    Returns the table as read back.  If the write fails the previous rows stay.  With
    ``bucket_by``, rows are dealt by that column to as many sorted files as there are
    ``buckets``; tables with equal buckets join on it without a shuffle.
    """
    spark = df.sparkSession
    db, table = split_name(spark, name)
    version = _new_version(table)
    writer = df.write
    if bucket_by:
        # Dealt as the buckets are, each task writes one file.
        writer = df.repartition(buckets, F.col(quote(bucket_by))).write.bucketBy(buckets, bucket_by).sortBy(bucket_by)
    writer.format(format).option("path", _new_folder(spark, db, table)).saveAsTable(full_name(db, version))
    spark.sql(f"ALTER TABLE {full_name(db, version)} SET TBLPROPERTIES ({_listed({OWNER_PROPERTY: table})})")
    return _publish(spark, db, table, version)


def _write_batch(df: DataFrame, schema: T.StructType, db: str, table: str, fmt: str) -> str:
    """Write a batch with ``schema``'s columns (by name, never by position) and types; returns its folder."""
    folder = _new_folder(df.sparkSession, db, table)
    columns = [F.col(quote(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields if f.name != BATCH_COLUMN]
    df.select(*columns).write.format(fmt).save(folder)
    return folder


def _partition(batch_id: str) -> str:
    return f"PARTITION ({BATCH_COLUMN} = '{check_batch_id(batch_id)}')"


def _publish_batches(spark: SparkSession, db: str, table: str, schema: T.StructType, folders: Mapping[str, str],
                     sources: Mapping[str, str], fmt: str) -> DataFrame:
    """A new version of ``db.table`` that holds the given batches where they are."""
    version = _new_version(table)
    columns = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields if f.name != BATCH_COLUMN)
    properties = {OWNER_PROPERTY: table} | {FOLDER_PROPERTY + b: f for b, f in folders.items()}
    properties |= {SOURCE_PROPERTY + b: f for b, f in sources.items() if b in folders}
    spark.sql(
        f"CREATE TABLE {full_name(db, version)} ({columns}, {BATCH_COLUMN} string) USING {fmt} "
        f"PARTITIONED BY ({BATCH_COLUMN}) LOCATION {_text(_new_folder(spark, db, table))} TBLPROPERTIES ({_listed(properties)})"
    )
    if folders:
        added = " ".join(f"{_partition(b)} LOCATION {_text(folder)}" for b, folder in folders.items())
        spark.sql(f"ALTER TABLE {full_name(db, version)} ADD {added}")
    return _publish(spark, db, table, version)


def replace_batches(spark: SparkSession, name: str, batches: Mapping[str, DataFrame], schema_of: DataFrame, *,
                    sources: Mapping[str, str] | None = None, format: str = "parquet") -> DataFrame:
    """Replace layer table ``name`` with the given batches.

    ``schema_of`` fixes the table's columns and types (for example the checked
    union of the batches).  Each batch is written on its own, so the write needs
    no sort or shuffle by batch.  ``sources`` tells from which folders they were made.
    """
    db, table = split_name(spark, name)
    folders = {b: _write_batch(df, schema_of.schema, db, table, format) for b, df in batches.items()}
    return _publish_batches(spark, db, table, schema_of.schema, folders, sources or {}, format)


def change_batches(spark: SparkSession, name: str, written: Mapping[str, DataFrame], withdrawn: Iterable[str] = (), *,
                   sources: Mapping[str, str] | None = None, format: str = "parquet") -> DataFrame:
    """Write some batches of layer table ``name`` and withdraw others, in one catalog update.

    Batches that are not named are shared with the version before and not read.
    """
    db, table = split_name(spark, name)
    schema = physical_table(spark, name).schema
    if BATCH_COLUMN not in schema.fieldNames():
        raise ValueError(f"{name} was not written by batch")
    held = _version_properties(spark, name)
    folders = _under(held, FOLDER_PROPERTY) | {b: _write_batch(df, schema, db, table, format) for b, df in written.items()}
    kept = {b: f for b, f in folders.items() if b not in set(withdrawn)}
    return _publish_batches(spark, db, table, schema, kept, _under(held, SOURCE_PROPERTY) | dict(sources or {}), format)


def append_batches(spark: SparkSession, name: str, batches: Mapping[str, DataFrame],
                   schema_of: DataFrame | None = None, *, format: str = "parquet") -> DataFrame:
    """Add batches to layer table ``name`` without rewriting its other batches.

    A batch already present is replaced, so repeating an append adds nothing
    twice.  A table that does not exist yet is created from ``schema_of``.
    """
    if current_version(spark, name) is None:
        return replace_batches(spark, name, batches, schema_of or next(iter(batches.values())), format=format)
    return change_batches(spark, name, batches, format=format)


def rewrite_batches(rows: DataFrame, name: str, batches: Iterable[str], *, format: str = "parquet") -> DataFrame:
    """Replace some batches of layer table ``name`` with ``rows``, which carry their own ``_batch``.

    A listed batch without rows stays loaded and empty.  Files of other batches are
    shared with the version before and not read.
    """
    spark = rows.sparkSession
    db, table = split_name(spark, name)
    schema = physical_table(spark, name).schema
    folder = _new_folder(spark, db, table)
    columns = [F.col(quote(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    rows.select(*columns).write.format(format).partitionBy(BATCH_COLUMN).save(folder)
    rewritten = {b: f"{folder}/{BATCH_COLUMN}={check_batch_id(b)}" for b in batches}
    held = _version_properties(spark, name)
    sources = {b: f for b, f in _under(held, SOURCE_PROPERTY).items() if b not in rewritten}
    return _publish_batches(spark, db, table, schema, _under(held, FOLDER_PROPERTY) | rewritten, sources, format)


def withdraw_batches(spark: SparkSession, name: str, batches: Iterable[str]) -> None:
    """Take whole batches out of layer table ``name``; they count as not loaded.  Absent ones are fine."""
    gone = set(batches) & set(loaded_batches(spark, name))
    if gone:
        change_batches(spark, name, {}, gone)


def _version_properties(spark: SparkSession, name: str) -> dict[str, str]:
    version = current_version(spark, name)
    return {} if version is None else _properties(spark, split_name(spark, name)[0], version)


def batch_folders(spark: SparkSession, name: str) -> dict[str, str]:
    """The folder of each batch of layer table ``name``; none if it was not written by batch."""
    return _under(_version_properties(spark, name), FOLDER_PROPERTY)


def batch_sources(spark: SparkSession, name: str) -> dict[str, str]:
    """The folder that each batch of layer table ``name`` was made from, where that was recorded."""
    return _under(_version_properties(spark, name), SOURCE_PROPERTY)


def loaded_batches(spark: SparkSession, name: str) -> list[str]:
    """Ids of the batches held by layer table ``name`` (catalog metadata only); none if it was not written by batch."""
    return sorted(batch_folders(spark, name))


def physical_table(spark: SparkSession, name: str) -> DataFrame:
    """The rows of layer table ``name`` with ``_batch``, if it was written by batch."""
    version = current_version(spark, name)
    if version is None:
        raise ValueError(f"{name} is not a layer table")
    db, _ = split_name(spark, name)
    return spark.read.table(full_name(db, version))


def record_run(spark: SparkSession, run: str, names: Iterable[str]) -> None:
    """Keep what layer tables ``names`` hold now under the name ``run``; one of that name is replaced."""
    check_batch_id(run)
    for name in names:
        db, table = split_name(spark, name)
        version = current_version(spark, name)
        if version is None:
            raise ValueError(f"{name} is not a layer table")
        spark.sql(f"ALTER VIEW {full_name(db, table)} SET TBLPROPERTIES ({_listed({RUN_PROPERTY + run: version})})")


def recorded_runs(spark: SparkSession, names: Iterable[str]) -> list[str]:
    """Runs that were recorded for every one of layer tables ``names``."""
    held = [set(_under(_properties(spark, *split_name(spark, name)), RUN_PROPERTY)) for name in names]
    return sorted(set.intersection(*held)) if held else []


def restore_run(spark: SparkSession, run: str, names: Iterable[str]) -> None:
    """Make layer tables ``names`` hold again what they held when ``run`` was recorded.

    Nothing is read or written but the catalog.  An unknown run is an error and changes
    no table.  A restore that was stopped is simply rerun.
    """
    names = list(names)
    if run not in recorded_runs(spark, names):
        raise ValueError(f"run {run!r} was not recorded for {', '.join(names)}")
    for name in names:
        db, table = split_name(spark, name)
        version = _properties(spark, db, table)[RUN_PROPERTY + run]
        if version != current_version(spark, name):
            _publish(spark, db, table, version)


def forget_run(spark: SparkSession, run: str, names: Iterable[str]) -> None:
    """Give up restoring ``run``; its versions leave the catalog at the next change, and files stay."""
    for name in names:
        target = full_name(*split_name(spark, name))
        spark.sql(f"ALTER VIEW {target} UNSET TBLPROPERTIES IF EXISTS ({_text(RUN_PROPERTY + run)})")


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop layer table ``name`` and its versions from the catalog, if they exist; files stay."""
    db, table = split_name(spark, name)
    if not spark.catalog.tableExists(full_name(db, table)):
        return
    if current_version(spark, name) is None:
        raise ValueError(f"{name} is not a layer table")
    spark.sql(f"DROP VIEW {full_name(db, table)}")
    _forget_versions(spark, db, table, keep=set())
