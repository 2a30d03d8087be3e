"""Ledger maintenance: remove stops that were loaded twice, unify spellings.

Each job writes its result as the ledger's next version in a single commit; if
it fails the ledger is unchanged. Running it again on its own output changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from stoplens.operators import quality
from stoplens.sources.tables import VersionedTable


def _replace(ledger: VersionedTable, rows: DataFrame) -> DataFrame:
    return ledger.spark.read.schema(ledger.schema).parquet(ledger.replace(rows))


def dedupe_ledger(ledger: VersionedTable, rows: DataFrame | None = None) -> DataFrame:
    """Keep the first load of each stop, from ``rows`` or else the ledger itself; returns the new content."""
    return _replace(ledger, quality.dedupe_ledger_rows(ledger.read() if rows is None else rows))


def unify_spellings(ledger: VersionedTable, rows: DataFrame | None = None) -> DataFrame:
    """Give each value one spelling, in ``rows`` or else the ledger itself; returns the new content."""
    return _replace(ledger, quality.unify_spellings(ledger.read() if rows is None else rows))
