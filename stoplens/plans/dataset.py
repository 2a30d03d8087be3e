"""Run each query against a folder of Parquet tables.

Every function here takes a session and a folder holding ``stop_ledger``,
``stop_log_raw``, ``stop_requests`` and ``form_choices`` as ``<name>.parquet``
and returns the query's DataFrame, ready for ``show``, ``write`` or ``collect``.
Jobs that also write tables put them in a fresh folder from ``work_dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from stoplens.operators import (
    accountability,
    adhoc,
    approx,
    classifiers,
    cleaning,
    forecast,
    metrics,
    patterns,
    prediction,
    profiling,
    quality,
    reports,
    sequence,
    staffing,
    steps,
    vehicles,
)
from stoplens.plans import ingest, maintenance, publish, scoring
from stoplens.plans.ingest import REJECT_SCHEMA
from stoplens.schema import LEDGER_SCHEMA
from stoplens.session import work_dir
from stoplens.sources import fs
from stoplens.sources.tables import VersionedTable, read_table, write_result
from stoplens.streaming import alerts, incremental, intake, live

log = logging.getLogger(__name__)


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_ledger")


def raw_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_log_raw")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_requests")


def form_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "form_choices")


def working_ledger(spark: SparkSession, data_dir: str, job: str, seed: bool = True) -> VersionedTable:
    """A writable ledger table in a fresh work folder, holding a copy of the
    folder's ``stop_ledger`` (or empty), so that jobs that append to or
    replace the ledger never modify their input folder."""
    table = VersionedTable(spark, fs.join(work_dir(spark, job), "ledger"), LEDGER_SCHEMA)
    if seed:
        table.replace(ledger(spark, data_dir))
    else:
        table.create_if_missing()
    return table


# Dashboard metrics and chart data.


def key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.key_metrics(ledger(spark, data_dir))


def total_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.total_stops(ledger(spark, data_dir))


def total_arrests(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.total_arrests(ledger(spark, data_dir))


def total_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.total_warnings(ledger(spark, data_dir))


def total_drug_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return steps.total_drug_stops(ledger(spark, data_dir))


def monthly_key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.monthly_key_metrics(ledger(spark, data_dir))


def stops_by_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.stops_by_violation(ledger(spark, data_dir))


def violations_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.violations_by_country(ledger(spark, data_dir))


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.gender_distribution(ledger(spark, data_dir))


def ledger_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ledger_overview(ledger(spark, data_dir))


def ledger_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ledger_null_counts(ledger(spark, data_dir))


def arrest_flag_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.arrest_flag_vs_outcome(ledger(spark, data_dir))


def adhoc_ledger_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The example analyst query, run as SQL text over the folder's ledger."""
    return adhoc.ledger_sql(spark, ledger(spark, data_dir), adhoc.SAMPLE_SQL)


def run_sql_text(spark: SparkSession, data_dir: str, sql_text: str = adhoc.SEARCH_SQL) -> DataFrame:
    """Any SQL text over the folder's ledger, as the table traffic_stops."""
    return adhoc.ledger_sql(spark, ledger(spark, data_dir), sql_text)


def search_disparity_by_race(spark: SparkSession, data_dir: str) -> DataFrame:
    return accountability.search_disparity_by_race(ledger(spark, data_dir))


def public_stop_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """The released stops, as written to their own table in a work folder."""
    out = fs.join(work_dir(spark, "public_stop_release"), "released")
    stops = ledger(spark, data_dir)
    released = spark.read.parquet(write_result(spark, accountability.public_stop_release(stops), out))
    kept = released.count()
    log.info("public release: %d stops released, %d withheld", kept, stops.count() - kept)
    return released


# The twenty insight reports.


def top_drug_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_drug_vehicles(ledger(spark, data_dir))


def top_searched_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_searched_vehicles(ledger(spark, data_dir))


def arrest_rate_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.arrest_rate_by_age_group(ledger(spark, data_dir))


def gender_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gender_by_country(ledger(spark, data_dir))


def search_rate_by_race_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.search_rate_by_race_gender(ledger(spark, data_dir))


def stops_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stops_by_time_of_day(ledger(spark, data_dir))


def avg_duration_by_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.avg_duration_by_violation(ledger(spark, data_dir))


def night_vs_day_arrests(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.night_vs_day_arrests(ledger(spark, data_dir))


def violation_search_arrest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.violation_search_arrest_rates(ledger(spark, data_dir))


def young_driver_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.young_driver_violations(ledger(spark, data_dir))


def least_escalated_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.least_escalated_violations(ledger(spark, data_dir))


def drug_rate_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.drug_rate_by_country(ledger(spark, data_dir))


def arrest_rate_by_country_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.arrest_rate_by_country_violation(ledger(spark, data_dir))


def searches_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.searches_by_country(ledger(spark, data_dir))


def yearly_country_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.yearly_country_trend(ledger(spark, data_dir))


def violation_trends_by_age_race(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.violation_trends_by_age_race(ledger(spark, data_dir))


def stops_by_year_month_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stops_by_year_month_hour(ledger(spark, data_dir))


def violation_rate_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.violation_rate_ranks(ledger(spark, data_dir))


def demographics_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.demographics_by_country(ledger(spark, data_dir))


def top_arrest_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_arrest_violations(ledger(spark, data_dir))


# Raw stop log: reading, profiling, cleaning.


def read_raw_stop_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.read_raw_stop_log(raw_log(spark, data_dir))


def preview_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.preview_raw_rows(raw_log(spark, data_dir))


def raw_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.raw_null_counts(raw_log(spark, data_dir))


def all_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.all_null_columns(raw_log(spark, data_dir))


def clean_stop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_stop_lines(raw_log(spark, data_dir))


def cleaned_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.cleaned_schema_profile(raw_log(spark, data_dir))


def raw_parse_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.raw_parse_quality(raw_log(spark, data_dir))


def assign_load_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence.assign_load_ids(raw_log(spark, data_dir))


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.ingest_rejects(raw_log(spark, data_dir))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_audit(raw_log(spark, data_dir))


def checkpoint_daily_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.checkpoint_daily_intake(raw_log(spark, data_dir))


def arrival_lag_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.arrival_lag_by_country(raw_log(spark, data_dir))


# Patterns in the ledger.


def unusual_stop_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.unusual_stop_days(ledger(spark, data_dir))


def arrest_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.arrest_patterns(ledger(spark, data_dir))


# Load jobs, run against a writable copy of the folder's ledger.


def ingest_stop_log(spark: SparkSession, data_dir: str) -> DataFrame:
    table = working_ledger(spark, data_dir, "ingest_stop_log")
    rejects = VersionedTable(spark, fs.join(table.root, "..", "rejects"), REJECT_SCHEMA)
    loaded, _ = ingest.ingest_stop_log(spark, raw_log(spark, data_dir), table, rejects)
    return loaded


def rebuild_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    table = working_ledger(spark, data_dir, "rebuild_ledger")
    rejects = VersionedTable(spark, fs.join(table.root, "..", "rejects"), REJECT_SCHEMA)
    rebuilt, _ = ingest.rebuild_ledger(spark, raw_log(spark, data_dir), table, rejects)
    return rebuilt


def dedupe_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    table = working_ledger(spark, data_dir, "dedupe_ledger", seed=False)
    return maintenance.dedupe_ledger(table, ledger(spark, data_dir))


def unify_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    table = working_ledger(spark, data_dir, "unify_spellings", seed=False)
    return maintenance.unify_spellings(table, ledger(spark, data_dir))


def publish_insight_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    out = work_dir(spark, "publish_insight_reports")
    return publish.publish_insight_reports(spark, ledger(spark, data_dir), out)


def search_type_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    return accountability.search_type_yield(ledger(spark, data_dir))


def repeat_stops_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicles.repeat_stops_by_outcome(ledger(spark, data_dir))


def monthly_stop_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of monthly stops; logs the tested year's error beside that of the year-earlier counts."""
    rows, errors = forecast.monthly_stop_forecast(ledger(spark, data_dir))
    log.info("stops missed in the tested year: %(forecast).0f, by the counts of the year before: %(year_earlier).0f", errors)
    return rows


# Data quality and vehicles.


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.spelling_variants(ledger(spark, data_dir))


def duplicate_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_stops(ledger(spark, data_dir))


def vehicle_stop_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicles.vehicle_stop_profile(ledger(spark, data_dir))


def vehicle_stop_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicles.vehicle_stop_intervals(ledger(spark, data_dir))


def checkpoint_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return staffing.checkpoint_peak_load(raw_log(spark, data_dir))


# Estimates.


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_vehicles(ledger(spark, data_dir))


def approx_age_quantiles_by_violation(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_age_quantiles_by_violation(ledger(spark, data_dir))


def approx_heavy_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_vehicles(ledger(spark, data_dir))


# Prediction form.


def duration_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction.duration_options(ledger(spark, data_dir))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    validated = prediction.validate_requests(
        requests(spark, data_dir), ledger(spark, data_dir), form_choices(spark, data_dir)
    )
    return validated.select("request_id", "is_valid", "invalid_reason")


def request_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    validated = prediction.validate_requests(
        requests(spark, data_dir), ledger(spark, data_dir), form_choices(spark, data_dir)
    )
    return prediction.request_validation_summary(validated)


def match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction.match_history(ledger(spark, data_dir), requests(spark, data_dir))


def predict_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction.predict_stop(ledger(spark, data_dir), requests(spark, data_dir))


def stop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction.stop_summary(ledger(spark, data_dir), requests(spark, data_dir))


def score_stop_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    out = fs.join(work_dir(spark, "score_stop_requests"), "scored_requests")
    return scoring.score_stop_requests(
        spark, requests(spark, data_dir), ledger(spark, data_dir), form_choices(spark, data_dir), out
    )


def predictor_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return prediction.predictor_backtest(ledger(spark, data_dir))


# Learned predictors; each run saves its model and evaluation in a work folder.


def outcome_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifiers.outcome_classifier(
        ledger(spark, data_dir), requests(spark, data_dir), work_dir(spark, "outcome_classifier")
    )


def violation_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifiers.violation_classifier(
        ledger(spark, data_dir), requests(spark, data_dir), work_dir(spark, "violation_classifier")
    )


def arrest_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return classifiers.arrest_classifier(
        ledger(spark, data_dir), requests(spark, data_dir), work_dir(spark, "arrest_classifier")
    )


# Streams: the folder's raw log (or requests) is read as a file stream and
# processed to the end; each run uses a fresh checkpoint and output folder.


def _raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return intake.raw_stream(spark, fs.join(data_dir, "stop_log_raw*.parquet"))


def _run(query) -> None:
    query.awaitTermination()


def incremental_stop_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    table = working_ledger(spark, data_dir, "incremental_stop_log_load")
    work = fs.join(table.root, "..", "load")
    _run(incremental.start_incremental_load(_raw_stream(spark, data_dir), table, work, fs.join(work, "_checkpoint")))
    return incremental.loaded_rows(work, table)


def streaming_key_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_dir(spark, "streaming_key_metrics")
    _run(live.start_key_metrics(spark, _raw_stream(spark, data_dir), work, fs.join(work, "_checkpoint")))
    return live.current_key_metrics(spark, work)


def streaming_stops_by_day_country(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_dir(spark, "streaming_stops_by_day_country")
    _run(live.start_stops_by_day_country(spark, _raw_stream(spark, data_dir), work, fs.join(work, "_checkpoint")))
    return live.current_stops_by_day_country(spark, work)


def streaming_top_drug_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_dir(spark, "streaming_top_drug_vehicles")
    _run(live.start_top_drug_vehicles(spark, _raw_stream(spark, data_dir), work, fs.join(work, "_checkpoint")))
    return live.current_top_drug_vehicles(spark, work)


def streaming_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_dir(spark, "streaming_request_scoring")
    stream = intake.request_stream(spark, fs.join(data_dir, "stop_requests*.parquet"))
    _run(live.start_request_scoring(
        spark, stream, ledger(spark, data_dir), form_choices(spark, data_dir), work, fs.join(work, "_checkpoint")))
    return live.scored_requests(spark, work)


def streaming_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_dir(spark, "streaming_late_drop")
    _run(live.start_closed_day_counts(spark, _raw_stream(spark, data_dir), work, fs.join(work, "_checkpoint")))
    return live.closed_day_counts(spark, work)


def closed_day_counts_by_allowance(spark: SparkSession, data_dir: str, allowance_days: int = 14) -> DataFrame:
    work = work_dir(spark, "closed_day_counts_by_allowance")
    _run(live.start_closed_day_counts(
        spark, _raw_stream(spark, data_dir), work, fs.join(work, "_checkpoint"), allowance_days))
    return live.closed_day_totals(spark, work)


def streaming_repeat_drug_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_dir(spark, "streaming_repeat_drug_alerts")
    _run(alerts.start_repeat_drug_alerts(spark, _raw_stream(spark, data_dir), work, fs.join(work, "_checkpoint")))
    return alerts.repeat_drug_alerts(spark, work)
