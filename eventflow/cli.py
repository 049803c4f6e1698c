"""Run a job from the command line (for schedulers and ``spark-submit``).

    python -m eventflow list
    python -m eventflow run daily_category_counts --tables /data/tables --out /data/out/daily
    python -m eventflow run daily_batch_clean --tables /data/tables --state /data/state --out /data/out/new

``run`` builds the job's DataFrame over the tables folder and writes it as
Parquet (or shows it with ``--show``).  The Spark session comes from the
environment (``spark-submit`` settings or ``SparkSession.builder`` defaults).
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventflow.plans import (
    daily,
    graph_jobs,
    ingest,
    landing,
    learning,
    log_queries,
    metrics,
    pin_analytics,
    pin_series,
    search,
    serving,
    streams,
    tracing,
    wide_store,
)

_MODULES = (
    log_queries, pin_analytics, pin_series, search, ingest, tracing, landing, daily, metrics, serving, wide_store, streams,
    graph_jobs, learning,
)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function taking exactly (spark, tables_dir)."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and all(
                p.default is not inspect.Parameter.empty for p in inspect.signature(fn).parameters.values()
                if p.name not in ("spark", "tables_dir")
            ):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and list or run a job; returns the exit code."""
    parser = argparse.ArgumentParser(prog="eventflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the input tables")
    run.add_argument("--state", help="folder where the job remembers what its earlier runs have done")
    run.add_argument("--out", help="where to write the result as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows instead of writing")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            print(name)
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    if not args.out and not args.show:
        parser.error("give --out or --show")
    takes_state = "state_dir" in inspect.signature(registry[args.job]).parameters
    if args.state and not takes_state:
        parser.error(f"{args.job} keeps no state between runs")
    options = {"state_dir": args.state} if args.state else {}
    spark = SparkSession.builder.appName(f"eventflow-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.tables, **options)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0
