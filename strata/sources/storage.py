"""Where jobs keep working files: stream checkpoints, sinks and landing copies.

On a cluster every executor must see these folders, so they live under the
shared folder named by ``spark.checkpoint.dir``.  Only when that setting is
absent and Spark runs in local mode is a private temporary folder created and
registered as the checkpoint folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_SAFE_PART = re.compile(r"^[A-Za-z0-9_.=-]+$")


def work_root(spark: SparkSession) -> str:
    """Shared folder for this library's working files."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        configured = sc.getCheckpointDir()
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        configured = tempfile.mkdtemp(prefix="strata-")
        sc.setCheckpointDir(configured)
    return configured.rstrip("/") + "/strata"


def run_dir(spark: SparkSession, *parts: str) -> str:
    """A new folder path under :func:`work_root`, unique to this call."""
    for part in parts:
        if not _SAFE_PART.match(part):
            raise ValueError(f"unsafe path part: {part!r}")
    return "/".join([work_root(spark), *parts, uuid.uuid4().hex])


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under :func:`work_root` and read from there, where several steps need it."""
    path = run_dir(df.sparkSession, "steps", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
