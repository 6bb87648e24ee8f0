"""Run one job against a lake folder from the command line.

    python -m tiervault <job> <lake_dir> [--out <new folder>] [--show N]

Without ``--out`` the first rows are printed; with it the result is written as Parquet to a
folder that must not exist yet. ``python -m tiervault --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tiervault.plans import jobs


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "utc_today"
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tiervault", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("lake_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)

    if args.list or not args.job:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.lake_dir:
        parser.error(f"unknown job or missing lake folder: {args.job}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tiervault-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.lake_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
