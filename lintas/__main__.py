"""Run one named job over a folder of raw tables and write its result as parquet.

    spark-submit --py-files lintas.zip -m lintas report_volume_revenue /data/raw /data/out/revenue
    python -m lintas --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import operations_jobs, streaming_jobs, warehouse_jobs

MODULES = (operations_jobs, warehouse_jobs, streaming_jobs)


def jobs() -> dict:
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == module.__name__ \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="lintas", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("output", nargs="?", help="where the result is written (parquet, overwritten)")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--master", default=None, help="Spark master when not started by spark-submit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables or not args.output:
        parser.error(f"unknown job {args.job!r} or missing folders; use --list")
    from .session import build_session
    spark = build_session(args.master)
    available[args.job](spark, args.tables).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
