"""Run one report from the command line.

    python -m tarmac QUERY DATA_DIR [--prepared PATH] [--out PATH] [--format parquet|csv|json] [--show N] [--set NAME=VALUE ...]

QUERY is a function name in ``tarmac.jobs`` (``python -m tarmac --list`` prints
them); DATA_DIR holds the stored tables.  With ``--out`` the result is written
there (the path must not exist yet); otherwise its first rows are printed.
``--prepared`` names a stored table of prepared flights, to be read instead of the raw ones.
``--set`` passes a parameter of the report, such as ``month=7``; digits become a number.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def _queries() -> dict:
    from tarmac import jobs

    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_") and name != "prepared"
    }


def _settings(pairs: list[str]) -> dict[str, str | int]:
    parts = [pair.partition("=") for pair in pairs]
    return {name: int(value) if value.isdecimal() else value for name, _, value in parts}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tarmac", description="Run one flight punctuality report.")
    parser.add_argument("query", nargs="?", help="report name")
    parser.add_argument("data_dir", nargs="?", help="folder holding the stored tables")
    parser.add_argument("--prepared", help="stored table of prepared flights")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv", "json"))
    parser.add_argument("--show", type=int, default=50, help="rows to print when not writing")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the report")
    parser.add_argument("--list", action="store_true", help="list the report names")
    args = parser.parse_args(argv)

    queries = _queries()
    if args.list:
        for name in sorted(queries):
            summary = (queries[name].__doc__ or "").strip().splitlines()
            print(f"{name:32s} {summary[0] if summary else ''}")
        return 0
    if not args.query or not args.data_dir:
        parser.error("give a report name and a data folder (or --list)")
    if args.query not in queries:
        parser.error(f"unknown report {args.query!r}; see --list")

    from tarmac import jobs
    from tarmac.session import build_session
    from tarmac.sources import sinks

    spark = build_session()
    if args.prepared:
        spark.conf.set(jobs.PREPARED_PATH, args.prepared)
    result = queries[args.query](spark, args.data_dir, **_settings(args.set))
    if args.out:
        if args.format == "csv":
            sinks.write_csv(result, args.out)
        elif args.format == "json":
            sinks.write_json_lines(result, args.out)
        else:
            result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
