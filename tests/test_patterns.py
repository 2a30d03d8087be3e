"""Unusual days, arrest patterns and unified spellings, on small ledgers made up for the tests."""

from __future__ import annotations

import datetime

from stoplens.operators import patterns, quality
from stoplens.schema import LEDGER_SCHEMA


def _ledger(spark, rows):
    blank = dict.fromkeys(LEDGER_SCHEMA.names)
    return spark.createDataFrame([{**blank, "id": i, **row} for i, row in enumerate(rows, 1)], LEDGER_SCHEMA)


def test_a_missing_day_and_a_busy_day_are_unusual(spark):
    first = datetime.date(2022, 1, 1)
    counts = [2] * 28 + [0, 2, 9]
    rows = [{"country_name": None, "stop_date": first + datetime.timedelta(d)} for d, n in enumerate(counts) for _ in range(n)]
    found = [(r.stop_date.day, r.stops, r.score is None) for r in patterns.unusual_stop_days(_ledger(spark, rows)).collect()]
    assert sorted(found) == [(29, 0, True), (31, 9, False)]
    assert patterns.unusual_stop_days(_ledger(spark, rows[:20])).collect() == []


def test_patterns_need_each_of_their_conditions(spark):
    rows = [{"violation": v, "driver_gender": g, "is_arrested": v == "DUI" and g == "M"} for v in ("DUI", "Speeding", None) for g in "MF"] * 5
    found = {tuple(r.conditions): (r.stops, r.arrests, r["lift"]) for r in patterns.arrest_patterns(_ledger(spark, rows)).collect()}
    assert found == {
        ("violation=DUI",): (10, 5, 3.0),
        ("driver_gender=M",): (15, 5, 2.0),
        ("driver_gender=M", "violation=DUI"): (5, 5, 6.0),
    }
    assert patterns.arrest_patterns(_ledger(spark, [{"violation": "DUI"}])).collect() == []
    assert patterns.arrest_patterns(_ledger(spark, [])).collect() == []


def test_one_spelling_is_left_and_stays(spark, odd):
    rows = [{"violation": v, "vehicle_number": p} for v, p in [("DUI", "ab 1"), ("dui ", "AB 1"), ("DUI", None), ("D.U.I.", " AB 1"), (None, "x")]]
    once = quality.unify_spellings(_ledger(spark, rows))
    assert [(r.violation, r.vehicle_number) for r in once.orderBy("id").collect()] == [
        ("DUI", " AB 1"), ("DUI", " AB 1"), ("DUI", None), ("D.U.I.", " AB 1"), (None, "x")]
    assert quality.spelling_variants(once).collect() == []
    assert sorted(once.collect(), key=repr) == sorted(quality.unify_spellings(once).collect(), key=repr)
