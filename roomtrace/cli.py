"""Run one job over a folder of input tables from the command line.

    python -m roomtrace.cli JOB FOLDER [--out PATH] [--show N] [--master URL]

JOB is a function of ``roomtrace.plans.batch``, ``roomtrace.plans.jobs`` or
a ``run_*`` function of ``roomtrace.streaming.services`` (named without the
prefix).  With ``--out`` the result is written there as Parquet; otherwise
the first ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from roomtrace.plans import batch, jobs
from roomtrace.session import build_session
from roomtrace.streaming import services


def available_jobs() -> dict:
    """Job name -> function of (spark, folder)."""
    found = {}
    for module in (batch, jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") \
                    and params[:2] == ["spark", "folder"]:
                found[name] = fn
    for name, fn in inspect.getmembers(services, inspect.isfunction):
        if fn.__module__ == services.__name__ and name.startswith("run_"):
            found[name.removeprefix("run_")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    table = available_jobs()
    parser = argparse.ArgumentParser(description="Run a roomtrace job.")
    parser.add_argument("job", choices=sorted(table))
    parser.add_argument("folder", help="folder holding <table>.parquet input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    result = table[args.job](spark, args.folder)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
