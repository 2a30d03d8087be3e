"""Command line: load delivered CSV files into the stop ledger.

    python -m stoplens.load /intake/2025-03 --ledger /warehouse/stop_ledger --rejects /warehouse/stop_rejects

Takes a folder, a pattern or several files. Prints how many records were read,
loaded and rejected.
"""

from __future__ import annotations

import argparse
import sys

from stoplens.plans.ingest import ingest_pipeline
from stoplens.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="stoplens.load", description="Load CSV stop logs into the ledger.")
    parser.add_argument("files", nargs="+", help="CSV files, or folders that hold them")
    parser.add_argument("--ledger", required=True, help="folder of the ledger table, created if needed")
    parser.add_argument("--rejects", required=True, help="folder of the table of rejected records, created if needed")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    _, report = ingest_pipeline(build_session(args.master), args.files, args.ledger, args.rejects)
    print(f"read {report.lines_read}, loaded {report.lines_loaded} from id {report.first_id}, rejected {report.lines_rejected}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
