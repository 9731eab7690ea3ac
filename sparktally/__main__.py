"""Run one job from the command line.

    python -m sparktally task_counters /data/tables --output /data/out/task_counters
    spark-submit --master yarn -m sparktally ...   (or: spark-submit sparktally/__main__.py ...)

The job reads ``<tables>/<name>.parquet`` tables. With ``--output`` the result
is written as Parquet (refusing an existing folder); otherwise the first rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from sparktally.plans import eventlogs, history, ingest, landing, telemetry

_MODULES = (telemetry, eventlogs, history, landing, ingest)


def available_jobs() -> dict:
    """Jobs taking ``(spark, tables_dir)``, by name."""
    jobs = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", None) != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="sparktally", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("tables", help="folder holding <name>.parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"sparktally-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
