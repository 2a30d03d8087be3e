"""Physical plans: filters and columns reach the scan, no Python in the
reports, no self-join, and no window over raw rows in a single partition."""

from __future__ import annotations

import pytest

from stoplens.operators import reports
from stoplens.plans import dataset


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def ledger(spark, sf001):
    return dataset.ledger(spark, sf001)


def test_reports_run_without_python(ledger):
    for name, report in reports.INSIGHT_REPORTS.items():
        plan = _plan(report(ledger))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_filter_and_columns_are_pushed_into_the_scan(ledger):
    plan = _plan(reports.top_drug_vehicles(ledger))
    assert "PushedFilters: [IsNotNull(drugs_related_stop), EqualTo(drugs_related_stop,true)]" in plan
    assert "ReadSchema: struct<drugs_related_stop:boolean,vehicle_number:string>" in plan
    assert "TakeOrderedAndProject" in plan


def test_age_race_trends_is_one_aggregate(ledger):
    plan = _plan(reports.violation_trends_by_age_race(ledger))
    assert "Join" not in plan


def test_windows_run_on_aggregates(ledger):
    for report in (reports.yearly_country_trend, reports.violation_rate_ranks):
        df = report(ledger)
        optimized = df._jdf.queryExecution().optimizedPlan().toString()
        window_at = optimized.index("Window")
        assert "Aggregate" in optimized[window_at:]
