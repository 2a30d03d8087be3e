"""Prediction form: validation, matching, modes with fallbacks, summary text."""

from __future__ import annotations

import pytest

from stoplens.operators import prediction
from tests.boundary import boundary_ledger, boundary_requests, form_choices


@pytest.fixture(scope="module")
def inputs(spark):
    return boundary_ledger(spark).cache(), boundary_requests(spark).cache(), form_choices(spark).cache()


def test_scores(inputs):
    ledger, requests, choices = inputs
    scored = prediction.score_requests(requests, ledger, choices).orderBy("request_id").collect()
    got = [(r.request_id, r.is_valid, r.invalid_reason, r.match_count, r.predicted_outcome, r.predicted_violation)
           for r in scored]
    assert got == [
        # Tie between Arrest and Warning goes to the lower text; country and race are ignored.
        (1, True, None, 2, "Arrest", "DUI"),
        (2, True, None, 1, "Ticket", "Speeding"),
        # Matching is case-sensitive, so 'v3' has no match and gets the fallbacks.
        (3, True, None, 0, "warning", "speeding"),
        # The only match has no outcome, so the outcome falls back alone.
        (4, True, None, 1, "warning", "Seatbelt"),
        (5, False, "driver_age", 0, "warning", "speeding"),
    ]


def test_summary_text(inputs):
    ledger, requests, _ = inputs
    summary = {r.request_id: r.summary for r in prediction.stop_summary(ledger, requests).collect()}
    assert summary[1] == (
        "Predicted violation: DUI. Predicted outcome: Arrest. A 25-year-old M driver from India was "
        "stopped for DUI at 12:05 AM on January 05, 2023. A search was conducted, and the stop was "
        "drug-related. Stop duration: 30+ Min. Vehicle number: V3."
    )
    assert summary[2].endswith("at 12:05 PM on January 05, 2023. No search was conducted, and the stop "
                               "was not drug-related. Stop duration: 0-15 Min. Vehicle number: V2.")


def test_summary_prints_unknown_for_nulls(spark, inputs):
    ledger, requests, _ = inputs
    blank = requests.where("request_id = 2").selectExpr(
        "request_id", "stop_date", "CAST(NULL AS STRING) AS stop_time", "CAST(NULL AS STRING) AS country_name",
        "driver_gender", "CAST(NULL AS INT) AS driver_age", "driver_race", "search_conducted", "search_type",
        "drugs_related_stop", "stop_duration", "'' AS vehicle_number",
    )
    text = prediction.stop_summary(ledger, blank).first().summary
    assert "A unknown-year-old F driver from unknown" in text
    assert "at unknown on" in text
    assert text.endswith("Vehicle number: .")


def test_match_history_and_duration_options(inputs):
    ledger, requests, _ = inputs
    ids = sorted(r.id for r in prediction.match_history(ledger, requests).collect())
    assert ids == [2, 3, 4, 10]
    options = [tuple(r) for r in prediction.duration_options(ledger).collect()]
    assert options == [("0-15 Min", 1), ("30+ Min", 3), ("16-30 Min", 5), ("unknown", 10)]


def test_one_row_per_request_even_with_repeats(spark, inputs):
    ledger, requests, choices = inputs
    repeated = requests.unionByName(requests)
    scored = prediction.score_requests(repeated, ledger, choices)
    assert scored.count() == 10
    assert scored.select("request_id").distinct().count() == 5


def test_validation_summary_counts_all_requests(inputs):
    ledger, requests, choices = inputs
    validated = prediction.validate_requests(requests, ledger, choices)
    summary = [tuple(r) for r in prediction.request_validation_summary(validated).collect()]
    assert summary == [(None, 4), ("driver_age", 1)]


def test_backtest_counts(inputs):
    ledger, _, _ = inputs
    row = prediction.predictor_backtest(ledger).first()
    # Only stop 10 is held out; its plate V9 appears nowhere else.
    assert tuple(row) == (1, 0, 0, 0, 0.0, 0.0)
