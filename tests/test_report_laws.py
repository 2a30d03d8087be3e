"""Laws the reports obey on the odd-rows tables (nulls, repeats, variants)."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stoplens.operators import metrics, reports
from stoplens.plans import dataset


@pytest.fixture(scope="module")
def ledger(spark, odd):
    return dataset.ledger(spark, odd).cache()


def test_last_running_total_equals_country_total(ledger):
    trend = reports.yearly_country_trend(ledger).collect()
    last = {}
    for r in trend:
        last[r.country_name] = r
    totals = {r.country_name: r["count"] for r in ledger.groupBy("country_name").count().collect()}
    arrests = {r.country_name: r.n for r in ledger.groupBy("country_name").agg(F.count_if("is_arrested").alias("n")).collect()}
    assert {k: v.cumulative_stops for k, v in last.items()} == totals
    assert {k: v.cumulative_arrests for k, v in last.items()} == arrests


def test_rates_lie_between_0_and_100(ledger):
    for report, columns in [
        (reports.arrest_rate_by_age_group, ["arrest_rate"]),
        (reports.search_rate_by_race_gender, ["search_rate"]),
        (reports.night_vs_day_arrests, ["arrest_rate"]),
        (reports.violation_search_arrest_rates, ["search_rate", "arrest_rate"]),
        (reports.drug_rate_by_country, ["drug_rate"]),
        (reports.arrest_rate_by_country_violation, ["arrest_rate"]),
        (reports.yearly_country_trend, ["arrest_rate_percent"]),
    ]:
        for r in report(ledger).collect():
            for c in columns:
                assert 0.0 <= r[c] <= 100.0


def test_group_totals_equal_row_count(ledger):
    n = ledger.count()
    assert sum(r.stop_count for r in reports.gender_by_country(ledger).collect()) == n
    assert sum(r["count"] for r in reports.demographics_by_country(ledger).collect()) == n
    assert sum(r.total_stops for r in reports.stops_by_time_of_day(ledger).collect()) == n
    assert sum(r.stops for r in metrics.arrest_flag_vs_outcome(ledger).collect()) == n
    monthly = metrics.monthly_key_metrics(ledger).agg(*[F.sum(c) for c in
                                                         ("total_stops", "total_arrests", "total_warnings", "total_drug_stops")])
    assert tuple(monthly.first()) == tuple(metrics.key_metrics(ledger).first())


def test_ranks_are_dense(ledger):
    ranks = reports.violation_rate_ranks(ledger).collect()
    for rate, rank in (("search_rate", "search_rank"), ("arrest_rate", "arrest_rank")):
        distinct = sorted({r[rate] for r in ranks}, reverse=True)
        assert all(r[rank] == distinct.index(r[rate]) + 1 for r in ranks)
