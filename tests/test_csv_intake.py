"""CSV intake: header binding, line numbers, and a round trip through files."""

from __future__ import annotations

import csv
import os

import pytest

from stoplens.operators import adhoc
from stoplens.plans import dataset


def _write_csv(folder, name, header, rows, end="\r\n"):
    with open(os.path.join(folder, name), "w", newline="") as f:
        w = csv.writer(f, lineterminator=end)
        w.writerow(header)
        w.writerows(rows)


def test_adhoc_sql_over_the_ledger(spark, odd):
    ledger = dataset.ledger(spark, odd)
    got = adhoc.ledger_sql(spark, ledger, "SELECT count(*) AS n FROM traffic_stops").first().n
    assert got == ledger.count()
    sample = adhoc.ledger_sql(spark, ledger, adhoc.SAMPLE_SQL).collect()
    assert len(sample) == 5 and sample[0].arrest_rate >= sample[-1].arrest_rate


def test_generic_profile_and_preview(spark, odd):
    from stoplens.operators.profiling import preview_rows, schema_profile

    ledger = dataset.ledger(spark, odd)
    profile = schema_profile(ledger).collect()
    assert [r.column_name for r in profile] == ledger.columns
    assert profile[0].non_null_count == profile[0].row_count == ledger.count()
    first = preview_rows(ledger, 3).collect()
    assert [r.id for r in first] == [r.id for r in ledger.orderBy("id").limit(3).collect()]
