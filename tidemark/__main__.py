"""Run one job from the command line.

    python -m tidemark weekly.weekly_end_to_end /data/partitions --show 20
    python -m tidemark feeds.missing_partitions /data/partitions --output /data/reports/missing
    python -m tidemark daily.daily_end_to_end /data/today --store /data/layers --as-of 2026-03-02T01:00

A job is named ``<module>.<function>`` of ``tidemark.plans``; it reads the input
tables of the folder and its result is shown or written as Parquet.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import importlib
import inspect

from pyspark.sql import SparkSession

PLAN_MODULES = ("calendar", "changes", "daily", "feeds", "forecast", "readings", "runs", "streams", "weekly")


def resolve(name: str):
    module, _, function = name.partition(".")
    if module not in PLAN_MODULES or not function:
        raise SystemExit(f"unknown job {name!r}; use <module>.<function> with module in {', '.join(PLAN_MODULES)}")
    job = getattr(importlib.import_module(f"tidemark.plans.{module}"), function, None)
    if job is None or function.startswith("_") or not callable(job):
        raise SystemExit(f"unknown job {name!r}")
    return job


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="<module>.<function> of tidemark.plans, e.g. weekly.weekly_end_to_end")
    parser.add_argument("folder", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when no output is given")
    parser.add_argument("--output", help="write the result as Parquet to this path instead of printing it")
    parser.add_argument("--store", help="folder of a lasting store that the job continues, instead of a new one")
    parser.add_argument("--as-of", type=_dt.datetime.fromisoformat, help="time up to which partitions are due, UTC")
    args = parser.parse_args(argv)
    job = resolve(args.job)
    options = {name: value for name, value in (("store", args.store), ("as_of", args.as_of)) if value is not None}
    for name in options.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{args.job} takes no --{name.replace('_', '-')}")
    spark = SparkSession.builder.appName(f"tidemark {args.job}").getOrCreate()
    result = job(spark, args.folder, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
