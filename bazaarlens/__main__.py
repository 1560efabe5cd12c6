"""Run one job from the command line.

    python -m bazaarlens JOB FOLDER [--output PATH] [--show N]

Under spark-submit, a script holding ``from bazaarlens.__main__ import main;
main()`` takes the same arguments.

FOLDER holds the raw tables as ``<table>.parquet``.  With ``--output`` the
result is written as Parquet to that new path (an existing path is never
overwritten); otherwise its first rows are printed.  The Spark session comes
from the environment (spark-submit, spark-defaults), so the same command
runs locally or on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from bazaarlens.plans import jobs


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of :mod:`bazaarlens.plans.jobs` that takes (spark, folder), by name."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters.values())
        required = [p for p in params if p.default is inspect.Parameter.empty]
        if [p.name for p in params[:2]] == ["spark", "folder"] and len(required) == 2:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> DataFrame:
    registry = available_jobs()
    parser = argparse.ArgumentParser(
        prog="python -m bazaarlens",
        description="Run one marketplace job.",
        epilog="jobs: " + ", ".join(sorted(registry)),
    )
    parser.add_argument("job", choices=sorted(registry), metavar="JOB", help="job name, e.g. report_suite")
    parser.add_argument("folder", help="folder holding <table>.parquet for the seven tables")
    parser.add_argument("--output", help="write the result as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"bazaarlens {args.job}").getOrCreate()
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return result


if __name__ == "__main__":
    main()
