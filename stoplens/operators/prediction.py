"""Outcome and violation prediction from matching past stops.

A request matches a past stop when the six keys in ``MATCH_KEYS`` are equal
(exact text; a null never matches). The prediction is the most frequent
outcome, and independently the most frequent violation, among the matches,
ties going to the lowest text; with no match the fixed fallbacks apply.

The ledger side is aggregated per key combination (count plus a mode per
target, each holding a small value-to-count map), with map-side partial
aggregation, so a plate that appears in a third of all stops becomes a few
rows per task before it is shuffled. Requests then join that aggregate.

A semi-join keeps the combinations that requests carry. Where their keys are
small enough to broadcast, Spark moves it below the aggregate, so that only
matching stops are aggregated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplens.functions import long_date, twelve_hour_time
from stoplens.schema import (
    FALLBACK_OUTCOME,
    FALLBACK_VIOLATION,
    FORM_MAX_AGE,
    FORM_MIN_AGE,
    LEDGER_COLUMNS,
    MATCH_KEYS,
)


def duration_options(ledger: DataFrame) -> DataFrame:
    """Distinct non-null durations with the id that first held each."""
    return (
        ledger.where(F.col("stop_duration").isNotNull())
        .groupBy("stop_duration")
        .agg(F.min("id").alias("first_seen_id"))
        .orderBy("first_seen_id")
    )


def _choices(form_choices: DataFrame, field: str) -> DataFrame:
    return (
        form_choices.where(F.col("field_name") == field)
        .select(F.col("choice").alias(field))
        .distinct()
        .withColumn(f"_ok_{field}", F.lit(True))
    )


def validate_requests(requests: DataFrame, ledger: DataFrame, form_choices: DataFrame) -> DataFrame:
    """Adds ``invalid_reason`` (first failing field, or null) and ``is_valid``.

    Checks in order: country, gender and race among the form's choices; age
    16-100; both flags present; duration among ``duration_options``. The
    choice lists and the duration list are small lookups joined by key.
    """
    checked = requests
    for field in ("country_name", "driver_gender", "driver_race"):
        checked = checked.join(_choices(form_choices, field), field, "left")
    durations = duration_options(ledger).select(
        "stop_duration", F.lit(True).alias("_ok_stop_duration")
    )
    checked = checked.join(durations, "stop_duration", "left")
    failures: list[tuple[str, Column]] = [
        ("country_name", F.col("_ok_country_name").isNull()),
        ("driver_gender", F.col("_ok_driver_gender").isNull()),
        ("driver_race", F.col("_ok_driver_race").isNull()),
        ("driver_age", ~F.coalesce(F.col("driver_age").between(FORM_MIN_AGE, FORM_MAX_AGE), F.lit(False))),
        ("search_conducted", F.col("search_conducted").isNull()),
        ("drugs_related_stop", F.col("drugs_related_stop").isNull()),
        ("stop_duration", F.col("_ok_stop_duration").isNull()),
    ]
    reason = F.when(failures[0][1], F.lit(failures[0][0]))
    for name, failed in failures[1:]:
        reason = reason.when(failed, F.lit(name))
    return checked.select(
        *requests.columns,
        reason.alias("invalid_reason"),
    ).withColumn("is_valid", F.col("invalid_reason").isNull())


def request_validation_summary(validated: DataFrame) -> DataFrame:
    """Requests per invalid_reason (null for valid ones)."""
    return (
        validated.groupBy("invalid_reason")
        .agg(F.count(F.lit(1)).alias("requests"))
        .orderBy(F.desc("requests"), F.col("invalid_reason").asc_nulls_first())
    )


def _keyed(df: DataFrame) -> DataFrame:
    """Rows whose six match keys are all present (a null never matches)."""
    cond = F.lit(True)
    for k in MATCH_KEYS:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond)


def match_history(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """Ledger rows matching at least one request on the six keys, once each."""
    wanted = _keyed(requests).select(*MATCH_KEYS)
    return _keyed(ledger).join(wanted, MATCH_KEYS, "left_semi").select(*LEDGER_COLUMNS)


def match_statistics(history: DataFrame, requests: DataFrame | None = None) -> DataFrame:
    """Per key combination: matches, most common outcome and violation.

    With ``requests``, only key combinations some request carries are kept.
    """
    stats = _keyed(history).groupBy(*MATCH_KEYS).agg(
        F.count(F.lit(1)).alias("match_count"),
        F.mode("stop_outcome", True).alias("_mode_outcome"),
        F.mode("violation", True).alias("_mode_violation"),
    )
    if requests is None:
        return stats
    return stats.join(_keyed(requests).select(*MATCH_KEYS), MATCH_KEYS, "left_semi")


def predict_from(requests: DataFrame, stats: DataFrame, id_col: str = "request_id") -> DataFrame:
    """Requests joined to ``match_statistics``, with fallbacks for no match."""
    joined = requests.join(stats, MATCH_KEYS, "left")
    return joined.select(
        *requests.columns,
        F.coalesce("match_count", F.lit(0)).cast("long").alias("match_count"),
        F.coalesce("_mode_outcome", F.lit(FALLBACK_OUTCOME)).alias("predicted_outcome"),
        F.coalesce("_mode_violation", F.lit(FALLBACK_VIOLATION)).alias("predicted_violation"),
    )


def predict_stop(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request: match count and the two predictions."""
    predicted = predict_from(requests, match_statistics(ledger, requests))
    return predicted.select("request_id", "match_count", "predicted_outcome", "predicted_violation")


def _part(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("unknown"))


def summary_text(df: DataFrame) -> Column:
    """The plain-text summary the form shows after a prediction."""
    search = F.when(F.col("search_conducted"), "A search was conducted").when(
        ~F.col("search_conducted"), "No search was conducted"
    )
    drugs = F.when(F.col("drugs_related_stop"), "was drug-related").when(
        ~F.col("drugs_related_stop"), "was not drug-related"
    )
    return F.concat(
        F.lit("Predicted violation: "), _part(F.col("predicted_violation")),
        F.lit(". Predicted outcome: "), _part(F.col("predicted_outcome")),
        F.lit(". A "), _part(F.col("driver_age")),
        F.lit("-year-old "), _part(F.col("driver_gender")),
        F.lit(" driver from "), _part(F.col("country_name")),
        F.lit(" was stopped for "), _part(F.col("predicted_violation")),
        F.lit(" at "), _part(twelve_hour_time("stop_time")),
        F.lit(" on "), _part(long_date("stop_date")),
        F.lit(". "), _part(search),
        F.lit(", and the stop "), _part(drugs),
        F.lit(". Stop duration: "), _part(F.col("stop_duration")),
        F.lit(". Vehicle number: "), _part(F.col("vehicle_number")),
        F.lit("."),
    )


def stop_summary(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """One row per request with its prediction summary text."""
    predicted = predict_from(requests, match_statistics(ledger, requests))
    return predicted.select("request_id", summary_text(predicted).alias("summary"))


def score_requests(requests: DataFrame, ledger: DataFrame, form_choices: DataFrame) -> DataFrame:
    """Validation, predictions and summary for every request."""
    validated = validate_requests(requests, ledger, form_choices)
    predicted = predict_from(validated, match_statistics(ledger, requests))
    return predicted.select(
        "request_id",
        "is_valid",
        "invalid_reason",
        "match_count",
        "predicted_outcome",
        "predicted_violation",
        summary_text(predicted).alias("summary"),
    )


def predictor_backtest(ledger: DataFrame, holdout_modulus: int = 10) -> DataFrame:
    """Accuracy of the lookup predictor on held-out past stops.

    Stops whose id is divisible by ``holdout_modulus`` are predicted from all
    other stops, exactly as requests are.
    """
    held = F.col("id") % holdout_modulus == 0
    history = ledger.where(~held)
    held_out = ledger.where(held).select(
        *MATCH_KEYS,
        F.col("stop_outcome").alias("_true_outcome"),
        F.col("violation").alias("_true_violation"),
    )
    predicted = predict_from(held_out, match_statistics(history, held_out))
    n = F.count(F.lit(1))
    return predicted.agg(
        n.alias("held_out"),
        F.count_if(F.col("match_count") > 0).alias("matched"),
        F.count_if(F.col("predicted_outcome") == F.col("_true_outcome")).alias("outcome_hits"),
        F.count_if(F.col("predicted_violation") == F.col("_true_violation")).alias("violation_hits"),
    ).select(
        "held_out",
        "matched",
        "outcome_hits",
        "violation_hits",
        F.when(F.col("held_out") > 0, F.col("outcome_hits") / F.col("held_out")).alias("outcome_accuracy"),
        F.when(F.col("held_out") > 0, F.col("violation_hits") / F.col("held_out")).alias("violation_accuracy"),
    )
