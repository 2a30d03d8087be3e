"""Published reports equal those computed on the whole ledger."""

from __future__ import annotations

import pytest

from stoplens.operators.reports import INSIGHT_REPORTS
from stoplens.plans import dataset, publish
from stoplens.sources.tables import read_result


def test_reports_from_shared_counts(spark, odd, scratch):
    ledger = dataset.ledger(spark, odd).cache()
    manifest = {r.report_name: r.row_count for r in publish.publish_insight_reports(spark, ledger, scratch).collect()}
    assert list(manifest) == list(INSIGHT_REPORTS)
    for name, report in INSIGHT_REPORTS.items():
        want, stored = report(ledger), read_result(spark, f"{scratch}/{name}")
        rows = want.collect()
        assert stored.dtypes == want.dtypes and manifest[name] == len(rows)
        for got, row in zip(stored.collect(), rows, strict=True):
            assert tuple(got) == pytest.approx(tuple(row)) if None not in row and all(isinstance(x, (int, float)) for x in row) else got == row
