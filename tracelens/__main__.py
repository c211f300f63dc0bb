"""Run one tracelens job from the command line.

    python -m tracelens capacity_lost /data/trace-2011 --show 20
    python -m tracelens tasks_per_class /data/trace-2011 --csv /results/tasks_per_class
    python -m tracelens ingest_trace_2011 /raw/trace-2011 --format csv --output /data/ingested --show 6
    python -m tracelens capacity_lost /data/ingested --show 1
    python -m tracelens --list

The job reads the trace tables below ``trace_dir``, or the newest tables that an
ingestion job stored there; ``--csv`` stores the result as a CSV report in a new
version folder below the given folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tracelens import jobs


def available_jobs() -> dict[str, object]:
    return {name: fn for name, fn in vars(jobs).items()
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tracelens", description=__doc__.splitlines()[1])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("trace_dir", nargs="?", help="folder holding the trace tables")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--csv", help="store the result as CSV below this folder")
    parser.add_argument("--format", help="format of the raw tables, for ingestion jobs: csv, json or parquet")
    parser.add_argument("--output", help="folder for the tables that the job itself stores")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    found = available_jobs()
    if args.list:
        for name, fn in sorted(found.items()):
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in found or not args.trace_dir:
        parser.error("give a job name from --list and a trace folder")
    taken = inspect.signature(found[args.job]).parameters
    output = "table_dir" if "table_dir" in taken else "output_dir"
    options = {k: v for k, v in (("format", args.format), (output, args.output)) if v}
    if options.keys() - taken.keys():
        parser.error(f"{args.job} takes no {' or '.join(sorted(options.keys() - taken.keys()))}")

    from tracelens.session import build_session
    from tracelens.sources.sinks import new_version, write_csv

    spark = build_session(f"tracelens-{args.job}", master=args.master)
    result = found[args.job](spark, args.trace_dir, **options)
    if args.csv:
        path = new_version(args.csv)
        write_csv(result, path)
        print(path)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.csv and not args.show:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
