"""Run a dockflow job from the command line.

    python -m dockflow JOB SRC [--now T] [--hours H] [--start T] [--end T]
                       [--llid N ...] [--days D] [--format show|json|csv|parquet]
                       [--out PATH]

JOB is a job name such as ``station_overview`` or ``map_page`` (see
``--list``); SRC is the folder holding the tables as ``<name>.parquet``.
Options a job does not take are ignored. Without ``--out`` the result is
shown; with it, written in ``--format``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from dockflow.plans import jobs, pages


def available_jobs() -> dict[str, Callable]:
    """Job name -> job function, from the jobs and pages modules."""
    found = {}
    for module in (jobs, pages):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name[: -len("_job")]] = fn
    return found


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="python -m dockflow", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("src", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--now", help="wall time the job runs as of (default: its newest data)")
    parser.add_argument("--hours", type=float, help="trailing window in hours")
    parser.add_argument("--start", help="range start, 'yyyy-MM-dd HH:mm[:ss]'")
    parser.add_argument("--end", help="range end, 'yyyy-MM-dd HH:mm[:ss]'")
    parser.add_argument("--llid", type=int, action="append", dest="llids", help="station key (repeatable)")
    parser.add_argument("--days", type=int, help="look-back of the weekly pattern in days")
    parser.add_argument("--every", type=int, help="downsampling step in minutes")
    parser.add_argument("--format", default="parquet", choices=["show", "json", "csv", "parquet"])
    parser.add_argument("--out", help="output folder; without it the result is shown")
    return parser.parse_args(argv)


def job_kwargs(fn: Callable, args: argparse.Namespace) -> dict:
    """The given options that ``fn`` accepts, by parameter name."""
    given = {k: getattr(args, k) for k in ("now", "hours", "start", "end", "llids", "days", "every")}
    accepted = inspect.signature(fn).parameters
    return {k: v for k, v in given.items() if v is not None and k in accepted}


SHOWN_ROWS = 50


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    known = available_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(known)))
        return 0
    if args.job not in known or not args.src:
        print(f"unknown job {args.job!r} or missing SRC; --list shows the jobs", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"dockflow {args.job}").getOrCreate()
    fn = known[args.job]
    result = fn(spark, args.src, **job_kwargs(fn, args))
    if not args.out or args.format == "show":
        result.show(SHOWN_ROWS, truncate=False)
        print(f"At most {SHOWN_ROWS} rows are shown; --out writes them all.")
    else:
        writer = result.write.mode("errorifexists")
        if args.format == "csv":
            writer.option("header", "true").csv(args.out)
        elif args.format == "json":
            writer.option("ignoreNullFields", "false").json(args.out)
        else:
            writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
