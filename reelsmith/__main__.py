"""Run a named job from the command line.

    python -m reelsmith list
    python -m reelsmith <job> <folder> [--output PATH] [--show N] [--master URL]

``folder`` holds the film tables as Parquet. With ``--output`` the result is
appended to that Parquet path (created when absent); otherwise ``--show`` rows
are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from reelsmith.plans import queries
from reelsmith.session import build_session


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(queries).items()
        if not name.startswith("_") and inspect.isfunction(fn) and fn.__module__ == queries.__name__
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m reelsmith", description="Run a named film-data job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("folder", nargs="?", help="folder holding the film tables as Parquet")
    parser.add_argument("--output", help="append the result to this Parquet path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in job_names():
            doc = inspect.getdoc(getattr(queries, name)) or ""
            print(f"{name:34s} {doc.splitlines()[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.folder:
        parser.error("give a job from 'list' and the folder of the film tables")
    spark = build_session(master=args.master)
    result = getattr(queries, args.job)(spark, args.folder)
    if args.output:
        result.write.mode("append").parquet(args.output)
    else:
        result.show(args.show, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
