"""Command line: run jobs, ad-hoc SQL and dataset generation with ``spark-submit`` or
``python -m wager_analytics``.

    python -m wager_analytics list
    python -m wager_analytics run top_games_by_revenue /data/wagering --show 20
    python -m wager_analytics run check_references /data/wagering --output /out/refs
    python -m wager_analytics sql /data/wagering "SELECT bet_status, count(*) FROM bets GROUP BY 1"

The Spark session comes from the environment (``spark-submit`` settings, or a local
session when run directly).  Outputs are written as Parquet (or JSON Lines) to a path
that must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

JOB_MODULES = ("reports", "checks", "storage", "streams", "runs")


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every runnable job of the ``plans`` package, by function name."""
    import importlib

    out = {}
    for name in JOB_MODULES:
        module = importlib.import_module(f"wager_analytics.plans.{name}")
        for fname, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or fname.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                out[fname] = fn
    return out


def describe(name: str, fn: Callable) -> str:
    """First docstring line of a job, or of the operator of the same name it runs."""
    import importlib

    doc = inspect.getdoc(fn)
    if not doc:
        for module in ("reports", "derive", "quality", "insights", "risk", "audit", "dashboard"):
            op = getattr(importlib.import_module(f"wager_analytics.operators.{module}"), name, None)
            if op is not None and inspect.getdoc(op):
                doc = inspect.getdoc(op)
                break
    if not doc:
        streaming = importlib.import_module("wager_analytics.streaming.messages")
        op = getattr(streaming, name, None)
        doc = inspect.getdoc(op) if op is not None else ""
    return (doc or "").splitlines()[0] if doc else ""


def _session() -> SparkSession:
    return SparkSession.builder.appName("wager-analytics").getOrCreate()


def _emit(df: DataFrame, show: int, output: str | None, fmt: str) -> None:
    if output:
        writer = df.write.mode("errorifexists")
        (writer.json(output) if fmt == "json" else writer.parquet(output))
    else:
        df.show(show, truncate=False)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wager_analytics", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run a job over a dataset root")
    run.add_argument("job")
    run.add_argument("root")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--output")
    run.add_argument("--format", choices=["parquet", "json"], default="parquet")
    sql = sub.add_parser("sql", help="run SQL over the entity tables of a dataset root")
    sql.add_argument("root")
    sql.add_argument("text")
    sql.add_argument("--show", type=int, default=20)
    sql.add_argument("--output")
    sql.add_argument("--format", choices=["parquet", "json"], default="parquet")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            print(f"{name:34s} {describe(name, fn)}")
        return 0
    spark = _session()
    if args.command == "run":
        table = jobs()
        if args.job not in table:
            print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
            return 2
        _emit(table[args.job](spark, args.root), args.show, args.output, args.format)
    elif args.command == "sql":
        from wager_analytics.plans.storage import run_sql_over_views

        _emit(run_sql_over_views(spark, args.root, args.text), args.show, args.output, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
