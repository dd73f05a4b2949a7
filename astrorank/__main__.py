"""Run one named job from the command line.

    python -m astrorank JOB TABLES [--out FOLDER] [--run FOLDER] [--master URL] [--conf KEY=VALUE ...]

``TABLES`` is the folder holding ``<table>.parquet`` for each input table.  With
``--out`` the result is written there as Parquet (replacing earlier contents);
without it the first rows are shown.  Streaming jobs keep their progress in the
``--run`` folder, and a later call with the same one resumes.  ``python -m astrorank --list`` names every
job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from astrorank.plans.catalog import JOBS
from astrorank.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="astrorank", description="Run one lead-routing job on Spark.")
    parser.add_argument("job", nargs="?", help="job name; see --list")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet per input table")
    parser.add_argument("--out", help="write the result here as Parquet instead of showing it")
    parser.add_argument("--run", help="folder where a streaming job keeps its progress, to resume later")
    parser.add_argument("--master", help="Spark master URL; the cluster's default when omitted")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE", help="extra Spark setting")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(JOBS)))
        return 0
    if args.job not in JOBS or not args.tables:
        parser.error(f"give a job name and a tables folder; jobs: {', '.join(sorted(JOBS))}")
    if args.run and "run" not in inspect.signature(JOBS[args.job]).parameters:
        parser.error(f"{args.job} is not a streaming job and takes no --run folder")
    options = {"run": args.run} if args.run else {}
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"astrorank-{args.job}", master=args.master, **conf)
    try:
        result = JOBS[args.job](spark, args.tables, **options)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.rows, truncate=False)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
