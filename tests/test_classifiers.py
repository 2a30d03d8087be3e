"""Learned predictors: held-out quality against simple baselines, determinism.

The ledger rows are invented: searched stops mostly end in arrest, others in
a citation or a warning depending on the hour.
"""

from __future__ import annotations

import datetime
import random

import pytest

from stoplens.operators import classifiers
from stoplens.schema import LEDGER_SCHEMA
from tests.boundary import boundary_requests


@pytest.fixture(scope="module")
def ledger(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1, 3001):
        searched = rng.random() < 0.25
        hour = rng.randrange(24)
        if searched:
            outcome = "Arrest" if rng.random() < 0.85 else "Citation"
        else:
            outcome = "Warning" if (hour < 6 and rng.random() < 0.8) else ("Citation" if rng.random() < 0.8 else "Warning")
        violation = "DUI" if searched and rng.random() < 0.7 else "Speeding"
        rows.append((i, datetime.date(2021, 1, 1), f"{hour:02d}:15:00", rng.choice(["USA", "India", "Canada"]),
                     rng.choice(["M", "F"]), rng.randrange(16, 80), "White", violation, searched, "None", outcome,
                     outcome == "Arrest", "0-15 Min", False, f"P{i}"))
    return spark.createDataFrame(rows, LEDGER_SCHEMA).cache()


def test_outcome_model_beats_majority_baseline(spark, ledger, scratch):
    trained = classifiers.train_label_classifier(ledger, "stop_outcome", scratch)
    ev = trained.evaluation.first()
    assert ev.accuracy >= ev.baseline_accuracy
    assert ev.accuracy > ev.baseline_accuracy + 0.05
    assert spark.read.parquet(f"{scratch}/evaluation").count() == 1


def test_predictions_are_deterministic_and_complete(spark, ledger, scratch):
    requests = boundary_requests(spark)
    first = classifiers.outcome_classifier(ledger, requests, f"{scratch}/a")
    second = classifiers.outcome_classifier(ledger, requests, f"{scratch}/b")
    a, b = sorted(map(tuple, first.collect())), sorted(map(tuple, second.collect()))
    assert [r[:2] for r in a] == [r[:2] for r in b]
    assert len(a) == 5 and all(0.0 <= r[2] <= 1.0 for r in a)
    assert {r[1] for r in a} <= {"Arrest", "Citation", "Warning"}


def test_prior_model_chosen_without_signal(spark, scratch):
    rng = random.Random(5)
    rows = [(i, None, None, None, None, None, None, "Speeding", False, "None",
             rng.choice(["Citation"] * 6 + ["Warning"] * 4), False, None, False, None) for i in range(1, 1001)]
    flat = spark.createDataFrame(rows, LEDGER_SCHEMA)
    ev = classifiers.train_label_classifier(flat, "stop_outcome", scratch).evaluation.first()
    assert ev.accuracy == ev.baseline_accuracy


def test_arrest_model_beats_constant_rate(spark, ledger, scratch):
    trained = classifiers.train_arrest_classifier(ledger, scratch)
    ev = trained.evaluation.first()
    assert ev.log_loss < ev.baseline_log_loss
    probs = classifiers.predict_arrest(trained.model, boundary_requests(spark)).collect()
    assert len(probs) == 5 and all(0.0 <= r.arrest_probability <= 1.0 for r in probs)


def test_models_score_after_an_observed_job_in_the_session(spark, ledger, scratch):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    observed = Observation("rows")
    spark.range(5).observe(observed, F.count(F.lit(1)).alias("n")).collect()
    assert observed.get["n"] == 5
    probs = classifiers.arrest_classifier(ledger, boundary_requests(spark), scratch).collect()
    assert len(probs) == 5
