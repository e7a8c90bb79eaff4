"""Run one job over a data folder and write its result as Parquet.

    python -m auditkit --list
    python -m auditkit billing_audit /data/staging /data/out/billing_audit
    spark-submit --py-files auditkit.zip auditkit/__main__.py billing_audit /data/staging /data/out

The data folder holds ``load_fields``, ``loads`` and ``affiliate_updates``
as Parquet. Jobs that keep state (streams, the incremental audit, the
snapshot merge) also write under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from auditkit.plans import queries


def jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == queries.__name__
            and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="auditkit", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder with the staged tables")
    parser.add_argument("output", nargs="?", help="new path for the result (Parquet); must not exist")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", help="Spark master, e.g. local[8] (default: from spark-submit)")
    parser.add_argument("--partition-by", help="column to partition the output by")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see --list")
    from auditkit.session import build_session
    spark = build_session(args.master, app_name=f"auditkit-{args.job}")
    # An existing output path is an error: the runner never replaces data.
    writer = available[args.job](spark, args.data_dir).write.mode("errorifexists")
    if args.partition_by:
        writer = writer.partitionBy(args.partition_by)
    writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
