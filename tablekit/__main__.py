"""Run a job from the command line.

    python -m tablekit list
    python -m tablekit run <job> <tables_dir> [--out PATH] [--format parquet|csv|json] [--show N]

A job is any ``<name>_job`` or ``<operator>_example`` function of
``tablekit.plans``; it reads ``<tables_dir>/<table>.parquet``. With ``--out``
the result is written there; otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

import tablekit.functions
import tablekit.operators
import tablekit.plans

Job = Callable[[SparkSession, str], DataFrame]


def available_jobs() -> dict[str, tuple[Job, str]]:
    """Every job of ``tablekit.plans`` by name (without its suffix), with a one-line summary.

    The summary is the job's docstring, or else that of the analysis or
    operator of the same name.
    """
    jobs: dict[str, tuple[Job, str]] = {}
    for info in pkgutil.iter_modules(tablekit.plans.__path__):
        module = importlib.import_module(f"tablekit.plans.{info.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__:
                continue
            for suffix in ("_job", "_example"):
                if name.endswith(suffix):
                    base = name[: -len(suffix)]
                    described = getattr(module, base, None) or getattr(tablekit.operators, base, None)
                    if described is None:
                        described = getattr(tablekit.functions, base, None)
                    doc = inspect.getdoc(fn) or inspect.getdoc(described) or ""
                    jobs[base] = (fn, doc.splitlines()[0] if doc else "")
    return dict(sorted(jobs.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tablekit", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, (_, summary) in jobs.items():
            print(f"{name:32s} {summary}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = SparkSession.builder.appName(f"tablekit-{args.job}").getOrCreate()
    result = jobs[args.job][0](spark, args.tables_dir)
    if args.out:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
