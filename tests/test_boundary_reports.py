"""Golden results, row order included, on the hand-checkable boundary ledger."""

from __future__ import annotations

import pytest

from stoplens.operators import metrics, reports
from tests.boundary import boundary_ledger

N = None


@pytest.fixture(scope="module")
def ledger(spark):
    return boundary_ledger(spark).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_key_metrics(ledger):
    assert rows(metrics.key_metrics(ledger)) == [(12, 4, 3, 3)]


def test_key_metrics_of_empty_ledger_is_zeros(ledger):
    assert rows(metrics.key_metrics(ledger.limit(0))) == [(0, 0, 0, 0)]


def test_chart_data(ledger):
    assert rows(metrics.stops_by_violation(ledger)) == [("Speeding", 5), ("DUI", 3), ("Seatbelt", 2), ("Signal", 1)]
    assert rows(metrics.violations_by_country(ledger)) == [("Canada", 5), ("India", 3), ("USA", 3)]
    assert rows(metrics.gender_distribution(ledger)) == [("M", 6), ("F", 5)]


def test_top_vehicles(ledger):
    assert rows(reports.top_drug_vehicles(ledger)) == [("V3", 2), ("V8", 1)]
    assert rows(reports.top_searched_vehicles(ledger)) == [("V3", 2), (N, 1), ("V5", 1)]


def test_arrest_rate_by_age_group(ledger):
    assert rows(reports.arrest_rate_by_age_group(ledger)) == [
        ("60+", 2, 1, 50.0), ("26-40", 3, 1, 33.33), ("18-25", 4, 1, 25.0),
        ("41-60", 2, 0, 0.0), ("Under 18", 1, 0, 0.0),
    ]


def test_gender_by_country(ledger):
    assert rows(reports.gender_by_country(ledger)) == [
        (N, "F", 1), ("Canada", N, 1), ("Canada", "F", 2), ("Canada", "M", 2),
        ("India", "F", 1), ("India", "M", 2), ("USA", "F", 1), ("USA", "M", 2),
    ]


def test_search_rate_by_race_gender(ledger):
    assert rows(reports.search_rate_by_race_gender(ledger)) == [
        ("White", N, 1, 1, 100.0), ("Asian", "M", 3, 2, 66.67), ("White", "M", 2, 1, 50.0),
        ("Black", "F", 1, 0, 0.0), ("Black", "M", 1, 0, 0.0), ("Hispanic", "F", 1, 0, 0.0),
        ("Other", "F", 2, 0, 0.0), ("White", "F", 1, 0, 0.0),
    ]


def test_time_of_day_and_night(ledger):
    assert rows(reports.stops_by_time_of_day(ledger)) == [
        ("Night", 4), ("Evening", 3), ("Morning", 3), ("Afternoon", 2),
    ]
    assert rows(reports.night_vs_day_arrests(ledger)) == [("Day", 7, 3, 42.86), ("Night", 5, 0, 0.0)]


def test_avg_duration_by_violation(ledger):
    assert rows(reports.avg_duration_by_violation(ledger)) == [
        ("DUI", 25.333333333333332), ("Speeding", 11.5), ("Seatbelt", 8.0), (N, 0.0), ("Signal", 0.0),
    ]


def test_violation_rates(ledger):
    assert rows(reports.violation_search_arrest_rates(ledger)) == [
        ("DUI", 66.67, 66.67), ("Speeding", 40.0, 20.0), (N, 0.0, 0.0), ("Seatbelt", 0.0, 0.0), ("Signal", 0.0, 0.0),
    ]
    assert rows(reports.least_escalated_violations(ledger)) == [
        (N, 0.0, 0.0), ("Seatbelt", 0.0, 0.0), ("Signal", 0.0, 0.0), ("Speeding", 40.0, 20.0), ("DUI", 66.67, 66.67),
    ]
    assert rows(reports.violation_rate_ranks(ledger)) == [
        (N, 0.0, 0.0, 3, 3), ("DUI", 66.67, 66.67, 1, 1), ("Seatbelt", 0.0, 0.0, 3, 3),
        ("Signal", 0.0, 0.0, 3, 3), ("Speeding", 40.0, 20.0, 2, 2),
    ]
    assert rows(reports.top_arrest_violations(ledger)) == [
        ("DUI", 3, 2, 66.67), ("Speeding", 5, 1, 20.0), (N, 1, 0, 0.0), ("Seatbelt", 2, 0, 0.0), ("Signal", 1, 0, 0.0),
    ]


def test_young_drivers(ledger):
    assert rows(reports.young_driver_violations(ledger)) == [("Speeding", 2), ("Seatbelt", 1)]


def test_country_reports(ledger):
    assert rows(reports.drug_rate_by_country(ledger)) == [
        ("Canada", 5, 2, 40.0), ("USA", 3, 1, 33.33), (N, 1, 0, 0.0), ("India", 3, 0, 0.0),
    ]
    assert rows(reports.arrest_rate_by_country_violation(ledger)) == [
        (N, N, 1, 0, 0.0), ("Canada", "DUI", 2, 1, 50.0), ("Canada", "Speeding", 3, 1, 33.33),
        ("India", "Seatbelt", 1, 0, 0.0), ("India", "Signal", 1, 0, 0.0), ("India", "Speeding", 1, 0, 0.0),
        ("USA", "DUI", 1, 1, 100.0), ("USA", "Seatbelt", 1, 0, 0.0), ("USA", "Speeding", 1, 0, 0.0),
    ]
    assert rows(reports.searches_by_country(ledger)) == [("Canada", 2), ("USA", 2)]


def test_yearly_country_trend(ledger):
    assert rows(reports.yearly_country_trend(ledger)) == [
        (N, 2022, 1, 0, 0.0, 1, 0), ("Canada", N, 1, 1, 100.0, 1, 1), ("Canada", 2020, 3, 1, 33.33, 4, 2),
        ("Canada", 2022, 1, 0, 0.0, 5, 2), ("India", 2021, 2, 0, 0.0, 2, 0), ("India", 2022, 1, 0, 0.0, 3, 0),
        ("USA", 2020, 1, 0, 0.0, 1, 0), ("USA", 2021, 2, 1, 50.0, 3, 1),
    ]


def test_violation_trends_by_age_race(ledger):
    assert rows(reports.violation_trends_by_age_race(ledger)) == [
        ("Asian", 25, "DUI", 1), ("Asian", 25, "Speeding", 1), ("Asian", 60, "Speeding", 1),
        ("Black", 18, "Speeding", 1), ("Black", 24, "Seatbelt", 1), ("Hispanic", 26, "Seatbelt", 1),
        ("Other", 41, "Signal", 1), ("White", 17, "Speeding", 1), ("White", 40, "DUI", 1), ("White", 61, "DUI", 1),
    ]


def test_stops_by_year_month_hour(ledger):
    assert rows(reports.stops_by_year_month_hour(ledger)) == [
        (N, N, N, 1), (2020, 1, 4, 1), (2020, 1, 5, 1), (2020, 6, 6, 1), (2020, 12, 11, 1), (2021, 1, 12, 1),
        (2021, 3, 16, 1), (2021, 7, 17, 1), (2021, 11, 19, 1), (2022, 2, 20, 1), (2022, 2, 21, 1), (2022, 8, 0, 1),
    ]


def test_demographics_by_country(ledger):
    assert rows(reports.demographics_by_country(ledger)) == [
        (N, 30, "F", "Other", 1), ("Canada", N, N, "White", 1), ("Canada", 17, "M", "White", 1),
        ("Canada", 18, "F", "Black", 1), ("Canada", 25, "M", "Asian", 1), ("Canada", 61, "F", "White", 1),
        ("India", 24, "M", "Black", 1), ("India", 41, "F", "Other", 1), ("India", 60, "M", "Asian", 1),
        ("USA", 25, "M", "Asian", 1), ("USA", 26, "F", "Hispanic", 1), ("USA", 40, "M", "White", 1),
    ]


def test_band_totals_equal_row_count(ledger):
    for report, column in [
        (reports.arrest_rate_by_age_group, "total_stops"),
        (reports.stops_by_time_of_day, "total_stops"),
        (reports.night_vs_day_arrests, "total_stops"),
        (reports.stops_by_year_month_hour, "total_stops"),
    ]:
        assert sum(r[column] for r in report(ledger).collect()) == 12


def test_reports_keep_schema_on_empty_input(ledger):
    empty = ledger.limit(0)
    for name, report in reports.INSIGHT_REPORTS.items():
        df = report(empty)
        assert df.collect() == [], name
        assert df.columns == report(ledger).columns


def test_reports_do_not_depend_on_partitioning(ledger):
    spread = ledger.repartition(5)
    for name, report in reports.INSIGHT_REPORTS.items():
        assert rows(report(ledger)) == rows(report(spread)), name
