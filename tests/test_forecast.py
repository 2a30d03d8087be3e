"""The monthly forecast on made-up ledgers with a known course."""

from __future__ import annotations

import datetime
import math

import pytest
from pyspark.sql import functions as F

from stoplens.operators import forecast


def months(first: int, last: int):
    return [datetime.date(n // 12, n % 12 + 1, 1) for n in range(first, last)]


def ledger_of(spark, counts):
    """A ledger with as many stops as ``counts`` (country, month, stops) says."""
    table = spark.createDataFrame(counts, "country_name string, month date, n int").where("n > 0")
    return table.select("country_name", F.explode(F.sequence(F.lit(1), "n")).alias("k"), "month").select(
        "country_name", F.date_add("month", F.col("k") % 28).alias("stop_date"))


def test_growing_and_seasonal_countries(spark):
    course = {"Up": lambda t, m: 100 + 10 * t, "Waves": lambda t, m: round(600 + 300 * math.sin(m / 6 * math.pi)), None: lambda t, m: 3}
    counts = [(c, m, f(t, m.month)) for c, f in course.items() for t, m in enumerate(months(2018 * 12, 2024 * 12))]
    rows, errors = forecast.monthly_stop_forecast(ledger_of(spark, [*counts, ("New", datetime.date(2023, 12, 1), 5)]))
    got = {(r.country_name, r.stop_month): r for r in rows.collect()}
    assert sorted(got, key=repr) == sorted(((c, m) for c in [*course, "New"] for m in months(2023 * 12, 2025 * 12)), key=repr)
    real = {(c, m): n for c, m, n in counts}
    for (country, month), r in got.items():
        assert r.actual_stops == (None if month.year == 2024 else real.get((country, month), 5 if month.month == 12 else 0))
        assert r.forecast_stops >= 0
    assert errors["forecast"] <= errors["year_earlier"] and errors["year_earlier"] >= 12 * 120
    assert got["Up", datetime.date(2024, 6, 1)].forecast_stops == pytest.approx(870, rel=0.1)
    tested = [r for r in got.values() if r.actual_stops is not None]
    assert sum(abs(r.forecast_stops - r.actual_stops) for r in tested) == pytest.approx(errors["forecast"])
    assert got["New", datetime.date(2023, 12, 1)].forecast_stops == 0


def test_short_and_empty_ledgers(spark):
    one = ledger_of(spark, [("A", datetime.date(2024, 2, 1), 2)])
    rows = forecast.monthly_stop_forecast(one)[0].collect()
    assert len(rows) == 24 and sum(r.actual_stops or 0 for r in rows) == 2 and all(math.isfinite(r.forecast_stops) for r in rows)
    assert forecast.monthly_stop_forecast(one.limit(0))[0].count() == 0
