"""The one-step-at-a-time cleaning functions agree with the one-pass cleaner."""

from __future__ import annotations

from stoplens.operators import cleaning, metrics, steps
from stoplens.plans import dataset
from tests.boundary import boundary_ledger


def test_steps_compose_to_clean_stop_lines(spark, odd):
    raw = cleaning.read_raw_stop_log(dataset.raw_log(spark, odd))
    stepwise = steps.conform_schema(
        steps.coerce_flags(
            steps.parse_stop_time(
                steps.parse_stop_date(steps.fill_search_type(steps.drop_raw_columns(steps.drop_all_null_columns(raw))))
            )
        )
    )
    assert "notes" not in steps.drop_all_null_columns(raw).columns
    one_pass = cleaning.clean_stop_lines(dataset.raw_log(spark, odd), keep=())
    assert stepwise.columns == one_pass.columns
    assert stepwise.schema["driver_age"].dataType.simpleString() == "int"
    got = sorted(map(tuple, stepwise.collect()), key=repr)
    want = sorted(map(tuple, one_pass.collect()), key=repr)
    assert got == want


def test_single_metrics_match_key_metrics(spark):
    ledger = boundary_ledger(spark)
    both = metrics.key_metrics(ledger).first()
    assert steps.total_stops(ledger).first()[0] == both.total_stops
    assert steps.total_arrests(ledger).first()[0] == both.total_arrests
    assert steps.total_warnings(ledger).first()[0] == both.total_warnings
    assert steps.total_drug_stops(ledger).first()[0] == both.total_drug_stops
