"""Run one job over a folder of tables, or bring a rollup table up to date.

    python -m meterflow JOB FOLDER OUTPUT [--start SECONDS] [--end SECONDS] [--sensor ID]
    python -m meterflow backfill READINGS TABLE [--end SECONDS] [--sensor ID ...] [--formulas NAME]

JOB is the name of a function in :mod:`meterflow.jobs` or
:mod:`meterflow.streaming.jobs` (for example ``table_rollup`` or
``live_topic_rollup``); FOLDER holds the tables as Parquet; OUTPUT is where
the result is written as Parquet (replaced if it exists).  Jobs over a time
range or for one sensor take these as options.

``backfill`` appends to the rollup table TABLE what the readings at READINGS
hold beyond it, up to the arrival time ``--end`` or the newest one.  The session comes from the
usual Spark configuration, so the same command runs locally or under
spark-submit on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession


def find_job(name: str):
    """The job function called ``name`` (a ``_job`` suffix may be left off)."""
    from meterflow import jobs
    from meterflow.streaming import jobs as live_jobs

    for module in (jobs, live_jobs):
        for attr in (name, f"{name}_job"):
            fn = getattr(module, attr, None)
            if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not attr.startswith("_"):
                return fn
    raise SystemExit(f"unknown job {name!r}")


def backfill(argv: list[str]) -> None:
    from meterflow.plans.backfill import update_table

    parser = argparse.ArgumentParser(prog="meterflow backfill")
    parser.add_argument("readings")
    parser.add_argument("table")
    parser.add_argument("--end", type=float, help="epoch seconds")
    parser.add_argument("--sensor", action="append", help="a sensor to resume on its own; may be repeated")
    parser.add_argument("--formulas", default="sch_3", help="the name of the rollup's formula list")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("meterflow backfill").getOrCreate()
    update_table(spark, args.readings, args.table, args.end, args.sensor, args.formulas)


def main(argv: list[str] | None = None) -> None:
    if argv and argv[0] == "backfill":
        return backfill(argv[1:])
    parser = argparse.ArgumentParser(prog="meterflow", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("output")
    parser.add_argument("--start", type=float, help="epoch seconds")
    parser.add_argument("--end", type=float, help="epoch seconds")
    parser.add_argument("--sensor", dest="sensor_id")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    given = {name: getattr(args, name) for name in ("start", "end", "sensor_id") if getattr(args, name) is not None}
    if unknown := given.keys() - inspect.signature(job).parameters.keys():
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    spark = SparkSession.builder.appName(f"meterflow {args.job}").getOrCreate()
    job(spark, args.folder.rstrip("/"), **given).write.mode("overwrite").parquet(args.output)


if __name__ == "__main__":
    main(sys.argv[1:])
