"""Run one analysis by name over a storage root: ``python -m tracewright NAME ROOT [--out PATH]``.

ROOT holds the trace tables, each as ``<table>.parquet`` or as CSV shards in
``<table>/`` (plain or gzip). Without ``--out`` or ``--table`` the first rows
are printed; ``--out`` writes the full result as Parquet, and ``--table``
commits it as a new version of a table (a quarantine, a merged event table),
which readers see only once it is complete. An unknown name exits with
status 2 and lists the known ones.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tracewright.jobs import JOBS
from tracewright.sources.versioned import write_version


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tracewright", description="Run a cluster-trace analysis with Spark.")
    parser.add_argument("name", help="analysis to run; one of: " + ", ".join(sorted(JOBS)))
    parser.add_argument("root", help="folder or URI holding the trace tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument(
        "--table", help="add the result as a new committed version of the table in this folder (see sources.versioned)"
    )
    parser.add_argument("--rows", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args(argv)
    if args.name not in JOBS:
        parser.print_usage(sys.stderr)
        print(f"unknown analysis {args.name!r}; known: {', '.join(sorted(JOBS))}", file=sys.stderr)
        return 2
    # Batch runs need no interactive server, so the web UI stays off.
    spark = (
        SparkSession.builder.appName(f"tracewright-{args.name}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    result = JOBS[args.name](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    elif args.table:
        print(write_version(result, args.table))
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
