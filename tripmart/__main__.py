"""Run one job from the command line.

    python -m tripmart <job> <input folder> [--rows N] [--master local[*]]
    python -m tripmart refresh_all_layers <input folder> --tables <new folder> [--zones <file>]
    python -m tripmart update_after_landings <input folder> --tables <that folder> --since "2026-01-01 00:00:00"
    python -m tripmart monthly_market_growth <input folder> --tables <that folder>
    spark-submit --py-files tripmart.zip -m tripmart <job> <input folder>

Prints the job's result (first N rows). ``python -m tripmart --list`` lists the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import sys

from tripmart.plans import jobs
from tripmart.session import build_session


def available_jobs() -> dict:
    return {
        name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripmart", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--rows", type=int, default=50)
    parser.add_argument("--master", default=None)
    parser.add_argument("--tables", help="where refresh_all_layers writes its tables and reports read them")
    parser.add_argument("--zones", help="zone reference of refresh_all_layers, Parquet or CSV")
    parser.add_argument("--since", help="update_after_landings brings in files that landed after this time")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    known = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(known.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in known or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing input folder")
    named = {name: value for name, value in (("tables", args.tables), ("zone_file", args.zones), ("since", args.since)) if value}
    if unknown := set(named) - set(inspect.signature(known[args.job]).parameters):
        parser.error(f"{args.job} does not take {', '.join(sorted(unknown))}")
    logging.basicConfig()
    logging.getLogger("tripmart").setLevel(logging.INFO)  # the builds report their figures
    spark = build_session(args.master) if args.master else build_session()
    known[args.job](spark, args.data_dir, **named).show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
