"""Command line: list the queries, or run one over a folder of tables.

    python -m deskflow list
    python -m deskflow run member_measures --data /path/to/tables [--rows 20] [--explain]
"""

import argparse

from deskflow import catalog
from deskflow.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="deskflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("name")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    run.add_argument("--master", default="local[*]")
    run.add_argument("--rows", type=int, default=20)
    run.add_argument("--explain", action="store_true")
    args = parser.parse_args()
    queries = catalog.queries()
    if args.command == "list":
        for name in sorted(queries):
            doc = (queries[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    spark = build_session(args.master)
    df = queries[args.name](spark, args.data)
    if args.explain:
        df.explain("formatted")
    df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
