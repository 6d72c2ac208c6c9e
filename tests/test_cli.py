"""The command-line job runner."""

from __future__ import annotations

import os
import tempfile

import pytest

from strata.jobs.__main__ import main


def test_runner_writes_a_job_result(spark, small_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "shape")
    main(["profiles.table_shape", small_dir, "--out", out])
    row = spark.read.parquet(out).first()
    assert row.column_count == 12 and row.row_count > 0
    with pytest.raises(Exception, match="exists"):
        main(["profiles.table_shape", small_dir, "--out", out])


def test_runner_writes_to_a_named_project(spark, small_dir):
    for _ in range(2):
        main(["bronze.bronze_load", small_dir, "--project", "cli_project"])
    rows = sum(spark.read.parquet(f"{small_dir}/title_batch_{x}.parquet").count() for x in "ab")
    assert spark.read.table("cli_project__bronze.titles").count() == rows


def test_runner_rejects_a_bare_name(small_dir):
    with pytest.raises(SystemExit):
        main(["table_shape", small_dir])
