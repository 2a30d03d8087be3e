"""Search disparity and the public release, against plain Python over the same rows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from stoplens.operators import accountability
from stoplens.operators.reports import age_band, night_or_day
from stoplens.functions import fold_text, hour_of
from stoplens.plans import dataset


@pytest.fixture()
def stops(spark, odd):
    ledger = dataset.ledger(spark, odd)
    return ledger, ledger.selectExpr("*", "year(stop_date) AS stop_year").withColumns(
        {"age_group": age_band(ledger["driver_age"]), "time_period": night_or_day(hour_of("stop_time")),
         "plate": fold_text("vehicle_number")}).collect()


def test_expected_searches(stops):
    ledger, rows = stops
    alike = defaultdict(list)
    for r in rows:
        alike[tuple(r[c] for c in accountability.CIRCUMSTANCES)].append(bool(r.search_conducted))
    expected = defaultdict(float)
    for r in rows:
        group = alike[tuple(r[c] for c in accountability.CIRCUMSTANCES)]
        expected[r.driver_race] += sum(group) / len(group)
    got = accountability.search_disparity_by_race(ledger).collect()
    assert {r.driver_race: r.expected_searches for r in got} == pytest.approx(dict(expected))
    assert sum(r.searches for r in got) == pytest.approx(sum(r.expected_searches for r in got))


@pytest.mark.parametrize("k", [1, 2, 5])
def test_release_needs_k_vehicles(stops, k):
    ledger, rows = stops
    plates = defaultdict(set)
    for r in rows:
        plates[tuple(r[c] for c in accountability.RECOGNISABLE)].add(r.plate)
    wanted = sum(len(plates[tuple(r[c] for c in accountability.RECOGNISABLE)] - {None}) >= k for r in rows)
    assert accountability.public_stop_release(ledger, k).count() == wanted


def test_search_types_and_repeated_stops(spark):
    import datetime

    from stoplens.operators.accountability import search_type_yield
    from stoplens.operators.vehicles import repeat_stops_by_outcome

    # Made-up searches and stops.
    searches = [(True, "Frisk, Consent", True, False), (True, "Consent ,Frisk,,Consent", False, True), (True, " , ", True, True), (False, "Frisk", True, True)]
    table = spark.createDataFrame(searches, "search_conducted boolean, search_type string, drugs_related_stop boolean, is_arrested boolean")
    assert [tuple(r) for r in search_type_yield(table).collect()] == [
        ("None", 1, 1, 1, 100.0, 100.0), ("Consent", 2, 1, 1, 50.0, 50.0), ("Frisk", 2, 1, 1, 50.0, 50.0)]
    day = lambda n: datetime.date(2020, 1, 1) + datetime.timedelta(n)
    stops = [("A1", "DUI", "Warning", day(0)), ("a1 ", "DUI", None, day(365)), ("A1", "DUI", "Arrest", day(731)), ("B", "DUI", "Warning", day(5)),
             ("B", "DUI", "Warning", day(5)), ("Unregistered", "DUI", "Warning", day(1)), (None, "DUI", "Warning", day(1)), ("B", "Signal", "Warning", day(9))]
    table = spark.createDataFrame(stops, "vehicle_number string, violation string, stop_outcome string, stop_date date")
    assert [tuple(r) for r in repeat_stops_by_outcome(table).collect()] == [
        ("DUI", None, 1, 0, 0.0), ("DUI", "Warning", 3, 1, 1 / 3), ("Signal", "Warning", 1, 0, 0.0)]
