"""Run one job from the command line.

    python -m tempest JOB TABLES_DIR [--set NAME=VALUE ...] [--out PATH] [--show N] [--master URL]

JOB is any job function name in ``tempest.plans`` (for example
``monthly_summary`` or ``train_event_classifier``). The result is written
as Parquet to ``--out`` when given, else its first rows are printed. ``--set``
gives the job further text arguments, such as where to put its tables:

    python -m tempest ingest_landed_files /landing/daily --set station_file=/landing/stations.txt --set out=/tables
"""

from __future__ import annotations

import argparse
import importlib

from tempest.session import build_session

PLAN_MODULES = ("profiling", "events", "evaluation", "scoring", "training", "ingest", "reports", "rainfall", "forecasting")


def find_job(name: str):
    """The job function called ``name`` in one of the plan modules."""
    for module in PLAN_MODULES:
        mod = importlib.import_module(f"tempest.plans.{module}")
        job = getattr(mod, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tempest", description="Run one tempest job.")
    parser.add_argument("job")
    parser.add_argument("tables_dir")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    spark = build_session(args.master, f"tempest-{args.job}")
    result = job(spark, args.tables_dir, **dict(pair.split("=", 1) for pair in args.set))
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
