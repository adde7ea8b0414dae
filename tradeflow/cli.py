"""Command line: run one named job over a folder of tables and save its result.

    python -m tradeflow JOB TABLES_DIR --out PATH [--format parquet|csv]
    python -m tradeflow --all TABLES_DIR --out FOLDER [--format parquet|csv]
    python -m tradeflow --list

Works the same under ``spark-submit``.  The result is written to a new path: an existing
path is never overwritten, so nothing the caller points at is deleted.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from tradeflow import catalog


def jobs() -> dict[str, object]:
    """Every public ``job(spark, tables_dir)`` of :mod:`tradeflow.catalog`."""
    found = {}
    for name, fn in inspect.getmembers(catalog, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != catalog.__name__:
            continue
        sig = inspect.signature(fn)
        if list(sig.parameters) == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tradeflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder holding consumption.parquet and the other tables")
    parser.add_argument("--out", help="new folder for the result")
    parser.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--all", action="store_true", help="run every job, each into FOLDER/<job>")
    args = parser.parse_args(argv)
    if args.all and args.job and not args.tables_dir:
        args.job, args.tables_dir = None, args.job

    available = jobs()
    if args.list:
        for name, fn in sorted(available.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.all:
        if not (args.tables_dir and args.out):
            parser.error("--all needs TABLES_DIR and --out")
    elif not (args.job and args.tables_dir and args.out):
        parser.error("JOB, TABLES_DIR and --out are required")
    elif args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    from tradeflow.session import configure
    from tradeflow.sources.files import write_csv

    spark = configure(SparkSession.builder.appName(f"tradeflow-{args.job or 'all'}").getOrCreate())

    def save(name: str, out: str) -> None:
        result = available[name](spark, args.tables_dir)
        if args.format == "csv":
            write_csv(result, out, mode="errorifexists")
        else:
            result.write.mode("errorifexists").parquet(out)
        print(f"{name}: wrote {args.format} to {out}")

    if args.all:
        with catalog.shared_inputs(spark, args.tables_dir):
            for name in sorted(available):
                save(name, f"{args.out.rstrip('/')}/{name}")
    else:
        save(args.job, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
