"""Command line: ``python -m reviewlake import <kind> <input_dir> <database>`` (or through spark-submit).

Runs one warehouse import (business, user, review or tip; case-insensitive)
and prints the row count of every table it wrote.
"""

from __future__ import annotations

import argparse
import sys

from reviewlake.plans.warehouse import run_import
from reviewlake.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="reviewlake")
    sub = parser.add_subparsers(dest="command", required=True)
    imp = sub.add_parser("import", help="load raw records of one kind into warehouse tables")
    imp.add_argument("kind", help="business, user, review or tip")
    imp.add_argument("input_dir", help="dataset folder holding the raw tables")
    imp.add_argument("database", help="target catalog database (created when absent)")
    args = parser.parse_args(argv)
    spark = build_session()
    report = run_import(spark, args.kind, args.input_dir, args.database)
    for row in report.orderBy("table_name").collect():
        print(f"{row.table_name}\t{row.rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
