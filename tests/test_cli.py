"""The command-line runner lists queries and writes a result."""

from __future__ import annotations

import os

from stoplens.__main__ import available_queries, main


def test_lists_queries():
    names = available_queries()
    assert "top_arrest_violations" in names and "ingest_stop_log" in names
    assert "ledger" not in names and "working_ledger" not in names


def test_writes_a_result(spark, odd, scratch):
    out = os.path.join(scratch, "result")
    assert main(["key_metrics", odd, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
