"""Command line: run one query on a folder of tables.

    python -m stoplens top_arrest_violations /data/stops
    python -m stoplens clean_stop_lines /data/stops --out /warehouse/clean_lines
    python -m stoplens run_sql_text /data/stops --sql "SELECT count(*) FROM traffic_stops"

Without ``--out`` the first rows are shown; with it the whole result is
written as Parquet to a new folder (the command refuses an existing one).
"""

from __future__ import annotations

import argparse
import sys

from stoplens.plans import dataset
from stoplens.session import build_session


def available_queries() -> list[str]:
    """Names of the queries that run on a folder of tables."""
    return sorted(
        name for name, fn in vars(dataset).items()
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == dataset.__name__
        and name not in {"ledger", "raw_log", "requests", "form_choices", "working_ledger"}
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stoplens", description="Run a stop-ledger query on a data folder.")
    parser.add_argument("query", choices=available_queries())
    parser.add_argument("data_dir", help="folder holding stop_ledger.parquet, stop_log_raw.parquet, ...")
    parser.add_argument("--out", help="write the full result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--sql", help="for run_sql_text: the query, over the table traffic_stops")
    args = parser.parse_args(argv)
    if args.sql and args.query != "run_sql_text":
        parser.error("--sql goes with run_sql_text")
    spark = build_session(args.master)
    given = {"sql_text": args.sql} if args.sql else {}
    result = getattr(dataset, args.query)(spark, args.data_dir, **given)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
