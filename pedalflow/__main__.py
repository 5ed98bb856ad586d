"""Run one job from the command line.

    python -m pedalflow JOB TABLES_FOLDER [--out PATH] [--master local[8]] [--show N]

JOB is the name of a job function in ``pedalflow.plans`` (for example
``rides_by_temperature`` or ``clean_trips``). The result is written as Parquet
to ``--out`` when given, otherwise its first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import learning, network, quality, ridership, storage
from .session import build_session

MODULES = (quality, ridership, network, storage, learning)


def jobs() -> dict:
    """Every function of ``(spark, tables)`` defined in the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pedalflow", description="Run one pedalflow job.")
    parser.add_argument("job", help="job name, or 'list' to print the job names")
    parser.add_argument("tables", nargs="?", help="folder holding rides.parquet, weather_hourly.parquet, ...")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--master", default=None, help="Spark master, for example local[8]")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    known = jobs()
    if args.job == "list":
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; try 'list'")
    spark = build_session(args.master)
    result = known[args.job](spark, args.tables)
    if args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
