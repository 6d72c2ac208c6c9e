"""Run one job from the command line.

    python -m strata.jobs silver.bronze_to_silver /data/delivery --show 20
    spark-submit -m strata.jobs profiles.bronze_profile /data/delivery --out /data/reports/profile

``<module>.<job>`` names a function of ``strata.jobs.<module>`` taking a Spark
session and the folder of delivered tables.  The result is shown, or written
as Parquet with ``--out`` to a folder that does not exist yet.  Jobs that write
tables keep them in their default project, or in the one named by ``--project``.
Stream jobs resume in the folder named by ``--sink``; without it they start anew.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m strata.jobs")
    parser.add_argument("job", help="<module>.<function>, e.g. silver.bronze_to_silver")
    parser.add_argument("data_dir", help="folder holding the delivered tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--project", help="project whose tables the job writes")
    parser.add_argument("--sink", help="folder for a stream job's rows and progress")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    if not module_name:
        parser.error("job must look like <module>.<function>")
    job = getattr(importlib.import_module(f"strata.jobs.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"strata {args.job}").getOrCreate()
    options = {k: v for k, v in (("project", args.project), ("sink", args.sink)) if v}
    result = job(spark, args.data_dir, **options)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
