"""Command line: run the full refresh or one job.

    python -m basketflow refresh INPUT_ROOT OUTPUT_ROOT [--seed 42]
    python -m basketflow run JOB INPUT_ROOT OUTPUT_PATH [--format parquet]
    python -m basketflow jobs

INPUT_ROOT holds one ``<table>.parquet`` per raw table.  The session is taken
from the environment (``spark-submit`` settings); ``--local`` starts a local
one instead.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from basketflow.plans import (events, exports, orders, payments, refresh, reports, reviews, segmentation, shoppers,
                              streams, text, tracking)

MODULES = [shoppers, events, orders, reports, payments, tracking, reviews, text, segmentation, exports, refresh, streams]


def available_jobs() -> dict:
    """Every ``*_job`` function of the plan modules, by name without the suffix."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="basketflow")
    parser.add_argument("--local", action="store_true", help="start a local session")
    sub = parser.add_subparsers(dest="command", required=True)
    r = sub.add_parser("refresh", help="run or resume every stage")
    r.add_argument("input_root")
    r.add_argument("output_root")
    r.add_argument("--seed", type=int, default=orders.DEFAULT_SEED)
    j = sub.add_parser("run", help="run one job and write its result")
    j.add_argument("job")
    j.add_argument("input_root")
    j.add_argument("output_path")
    j.add_argument("--format", default="parquet")
    sub.add_parser("jobs", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, fn in sorted(available_jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.local:
        from basketflow.session import local_session
        spark = local_session()
    else:
        spark = SparkSession.builder.getOrCreate()
    if args.command == "refresh":
        refresh.full_refresh(spark, args.input_root, args.output_root, args.seed).show(truncate=False)
    else:
        job = available_jobs()[args.job]
        job(spark, args.input_root).write.format(args.format).save(args.output_path)


if __name__ == "__main__":
    main()
