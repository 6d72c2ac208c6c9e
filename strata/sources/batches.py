"""Reading delivery batches."""

from __future__ import annotations

import os
import re
import zlib

from pyspark.sql import DataFrame, SparkSession

_BATCH_ID = re.compile(r"^[A-Za-z0-9_.-]+$")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """One delivery batch with exactly its stored schema: no inference or casts."""
    return spark.read.parquet(path)


def scan_batches(spark: SparkSession, paths: list[str] | tuple[str, ...]) -> list[DataFrame]:
    """Each batch read on its own, so each keeps its own stored schema.

    A single ``read.parquet(a, b)`` would merge the schemas silently and
    null-fill mismatched columns; reading separately lets the union check them.
    """
    return [scan_parquet(spark, p) for p in paths]


def batch_id_of(path: str) -> str:
    """Stable name of a delivered batch: its file or folder name and a checksum of its whole path.

    Deliveries often repeat a file name in dated folders; those are different batches.
    """
    path = path.rstrip("/")
    stem = os.path.basename(path)
    if stem.endswith(".parquet"):
        stem = stem[: -len(".parquet")]
    return check_batch_id(f"{stem}-{zlib.crc32(path.encode()):08x}")


def check_batch_id(batch_id: str) -> str:
    if not _BATCH_ID.match(batch_id or ""):
        raise ValueError(f"batch ids use letters, digits, '_', '.' and '-': {batch_id!r}")
    return batch_id


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
