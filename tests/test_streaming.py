"""Streaming jobs: files land in batches, the job is stopped and restarted.

The raw lines below are invented for the tests. One file is delivered twice
and one line is too long for the ledger.
"""

from __future__ import annotations

import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

from stoplens.schema import LEDGER_SCHEMA, RAW_TEXT_COLUMNS, REQUEST_SCHEMA
from stoplens.sources.tables import VersionedTable
from stoplens.streaming import alerts, incremental, intake, live
from tests.boundary import boundary_ledger, boundary_requests, form_choices
from stoplens.operators.prediction import score_requests

ARROW_SCHEMA = pa.schema(
    [("source_file", pa.string()), ("line_no", pa.int64()), ("file_time", pa.timestamp("us", tz="UTC"))]
    + [(c, pa.string()) for c in RAW_TEXT_COLUMNS]
)


def _line(file, no, landed, day, outcome, arrested, drugs, plate):
    values = dict.fromkeys(RAW_TEXT_COLUMNS)
    values.update(stop_date=day, stop_time="10:00:00", country_name="USA", driver_gender="M", driver_age="30",
                  driver_race="White", violation="Speeding", search_conducted="False", stop_outcome=outcome,
                  is_arrested=arrested, stop_duration="0-15 Min", drugs_related_stop=drugs, vehicle_number=plate)
    return {"source_file": file, "line_no": no, "file_time": landed, **values}


def _file(name, landed, n, plate_of=lambda i: f"P{i}"):
    return [_line(name, i, landed, "2021-03-01", "Citation" if i % 2 else "Arrest Driver",
                  "False" if i % 2 else "True", "True" if i % 3 == 0 else "False", plate_of(i))
            for i in range(1, n + 1)]


T0 = datetime.datetime(2021, 3, 2, 8, 0, tzinfo=datetime.timezone.utc)
DELIVERIES = [
    ("a.parquet", _file("in/a.csv", T0, 5)),
    ("b.parquet", _file("in/b.csv", T0 + datetime.timedelta(hours=1), 4)),
    # The same file delivered again.
    ("b-again.parquet", _file("in/b.csv", T0 + datetime.timedelta(hours=1), 4)),
    ("c.parquet", _file("in/c.csv", T0 + datetime.timedelta(hours=2), 3,
                        plate_of=lambda i: "X" * 25 if i == 2 else f"C{i}")),
]


def _land(folder, name, rows):
    pq.write_table(pa.Table.from_pylist(rows, schema=ARROW_SCHEMA), os.path.join(folder, name))


@pytest.fixture()
def intake_dir(scratch):
    folder = os.path.join(scratch, "intake")
    os.makedirs(folder)
    return folder


def _stored(spark, scratch):
    """The boundary ledger as a table."""
    table = VersionedTable(spark, os.path.join(scratch, "ledger"), LEDGER_SCHEMA)
    table.replace(boundary_ledger(spark))
    return table


def _expected_lines():
    seen = {}
    for _, rows in DELIVERIES:
        for r in rows:
            seen[(r["source_file"], r["line_no"])] = r
    return {k: r for k, r in seen.items() if len(r["vehicle_number"]) <= 20}


def test_incremental_load_survives_restart_and_skips_redelivery(spark, scratch, intake_dir):
    ledger = _stored(spark, scratch)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _land(intake_dir, *DELIVERIES[0])
    incremental.start_incremental_load(intake.raw_stream(spark, intake_dir), ledger, out, ckpt).awaitTermination()
    assert incremental.loaded_rows(out, ledger).count() == 5
    for name, rows in DELIVERIES[1:]:
        _land(intake_dir, name, rows)
    incremental.start_incremental_load(intake.raw_stream(spark, intake_dir), ledger, out, ckpt).awaitTermination()
    # A third run with nothing new changes nothing.
    incremental.start_incremental_load(intake.raw_stream(spark, intake_dir), ledger, out, ckpt).awaitTermination()
    loaded = incremental.loaded_rows(out, ledger).collect()
    assert len(loaded) == len(_expected_lines()) == 11
    ids = [r.id for r in loaded]
    assert len(set(ids)) == len(ids) and min(ids) > 12
    rejected = incremental.rejected_lines(spark, out).collect()
    assert [(r.source_file, r.line_no, r.reject_column) for r in rejected] == [("in/c.csv", 2, "vehicle_number")]
    assert ledger.read().count() == boundary_ledger(spark).count() + 11


def test_batch_replayed_after_a_crash_adds_nothing(spark, scratch, intake_dir):
    ledger, out = _stored(spark, scratch), os.path.join(scratch, "out")
    for name, rows in DELIVERIES[:2]:
        _land(intake_dir, name, rows)
    run = lambda ckpt: incremental.start_incremental_load(
        intake.raw_stream(spark, intake_dir, 1), ledger, out, os.path.join(scratch, ckpt)).awaitTermination()
    write, incremental.write_batch_once = incremental.write_batch_once, _crash_at(incremental.write_batch_once, "loaded_lines")
    try:
        with pytest.raises(Exception, match="power cut"):
            run("ckpt")
    finally:
        incremental.write_batch_once = write
    assert incremental.loaded_rows(out, ledger).count() == 5  # in the ledger, but not yet noted
    ledger.replace(ledger.read())  # and the ledger is rewritten before the restart
    run("ckpt")
    assert incremental.loaded_rows(out, ledger).count() == 9


def _crash_at(write, part):
    def written(spark, df, root, batch_id):
        if part in root:
            raise RuntimeError("power cut")
        return write(spark, df, root, batch_id)
    return written


def test_ranges_tell_loaded_lines(spark):
    lines = [("a", k) for k in (1, 2, 3, 7, 8, 12)] + [("b", 5)]
    ranges = incremental.line_ranges(spark.createDataFrame(lines, "source_file string, line_no long"))
    assert sorted(map(tuple, ranges.collect())) == [("a", 1, 3), ("a", 7, 8), ("a", 12, 12), ("b", 5, 5)]
    again = spark.createDataFrame([("a", k) for k in range(1, 10)] * 2 + [("c", 1)], "source_file string, line_no long")
    assert sorted(map(tuple, incremental.new_lines(again, ranges).collect())) == [("a", 4), ("a", 5), ("a", 6), ("a", 9), ("c", 1)]


def test_live_metrics_after_restart(spark, scratch, intake_dir):
    out, ckpt = os.path.join(scratch, "m"), os.path.join(scratch, "mckpt")
    days, dckpt = os.path.join(scratch, "d"), os.path.join(scratch, "dckpt")
    top, tckpt = os.path.join(scratch, "t"), os.path.join(scratch, "tckpt")
    for i, (name, rows) in enumerate(DELIVERIES):
        _land(intake_dir, name, rows)
        if i in (0, 3):
            live.start_key_metrics(spark, intake.raw_stream(spark, intake_dir), out, ckpt).awaitTermination()
            live.start_stops_by_day_country(spark, intake.raw_stream(spark, intake_dir), days, dckpt).awaitTermination()
            live.start_top_drug_vehicles(spark, intake.raw_stream(spark, intake_dir), top, tckpt).awaitTermination()
    lines = _expected_lines().values()
    arrests = sum("arrest" in r["stop_outcome"].lower() for r in lines)
    drugs = sum(r["drugs_related_stop"] == "True" for r in lines)
    assert tuple(live.current_key_metrics(spark, out).first()) == (11, arrests, 0, drugs)
    day_rows = [tuple(r) for r in live.current_stops_by_day_country(spark, days).collect()]
    assert day_rows == [("USA", datetime.date(2021, 3, 1), 11,
                         sum(r["is_arrested"] == "True" for r in lines), drugs)]
    top_rows = [tuple(r) for r in live.current_top_drug_vehicles(spark, top, k=3).collect()]
    assert top_rows == [("P3", 2), ("C3", 1)]
    # Folding the updates into a snapshot keeps the answer.
    assert live.compact_top_drug_vehicles(spark, top) is not None
    assert live.compact_top_drug_vehicles(spark, top) is None
    assert [tuple(r) for r in live.current_top_drug_vehicles(spark, top, k=3).collect()] == top_rows


def test_days_close_by_landing_time_and_late_lines_are_counted(spark, scratch, intake_dir):
    # Made-up deliveries: one stop is dated 2099 by mistake, one lands on the last day allowed, one a day too late.
    out, ckpt = os.path.join(scratch, "closed"), os.path.join(scratch, "closed-ckpt")

    def deliver(name, landed, days):
        landed = datetime.datetime(2021, 3, landed, 23, 30, tzinfo=datetime.timezone.utc)
        _land(intake_dir, name, [_line(name, i, landed, day, "Citation", "False", "True", "P1") for i, day in enumerate(days)])
        live.start_closed_day_counts(spark, intake.raw_stream(spark, intake_dir), out, ckpt, 7).awaitTermination()
        return sorted((str(r.stop_date), r.stops, r.drug_stops) for r in live.closed_day_totals(spark, out).collect())

    assert deliver("a.parquet", 2, ["2021-03-01", "2099-01-01", "2021-03-02"]) == []
    assert deliver("b.parquet", 8, ["2021-03-01", None]) == []
    assert deliver("c.parquet", 9, ["2021-03-01", "2021-03-09"]) == [("2021-03-01", 2, 2)]
    assert deliver("d.parquet", 10, ["2021-03-01"]) == [("2021-03-01", 2, 2), ("2021-03-02", 1, 1)]
    assert live.late_line_count(spark, out) == 3
    # A file that landed in time but is read after its days were closed: one day has counts, the other has none.
    assert deliver("e.parquet", 3, ["2021-03-02", "2021-02-27"]) == [("2021-03-01", 2, 2), ("2021-03-02", 1, 1)]
    assert live.late_line_count(spark, out) == 5


def test_repeated_drug_stops_raise_one_alert_each_in_any_order(spark, scratch, intake_dir):
    # Made-up plates and dates; files come in one by one, the job starts anew for each.
    out, ckpt = os.path.join(scratch, "alerts"), os.path.join(scratch, "alerts-ckpt")

    def deliver(name, stops):
        _land(intake_dir, name, [_line(name, i, T0, day, "Citation", "False", drugs, plate) for i, (day, plate, drugs) in enumerate(stops)])
        alerts.start_repeat_drug_alerts(spark, intake.raw_stream(spark, intake_dir), out, ckpt).awaitTermination()
        return sorted((r.source_file[0], r.line_no, str(r.earlier_date)) for r in alerts.repeat_drug_alerts(spark, out).collect())

    first = [("2021-03-01", "P1", "True"), ("2021-03-01", "p1 ", "True"), ("2020-02-29", "P1", "True"), ("2021-01-01", "P1", "False"),
             ("2021-03-01", "UNREGISTERED", "True"), ("2021-02-01", "unregistered", "True"), (None, "P1", "True")]
    assert deliver("a.parquet", first) == []
    late = deliver("b.parquet", [("2020-03-01", "P1", "True"), ("2021-03-01", None, "True")])
    assert late == [("a", 0, "2020-03-01"), ("a", 1, "2020-03-01"), ("b", 0, "2020-02-29")]
    assert deliver("c.parquet", [("2021-03-01", "P1", "True")]) == [*late, ("c", 0, "2020-03-01")]


def test_request_scoring_stream_equals_batch(spark, scratch):
    ledger, requests, choices = boundary_ledger(spark), boundary_requests(spark), form_choices(spark)
    folder = os.path.join(scratch, "requests")
    os.makedirs(folder)
    full = requests.select(*[f.name for f in REQUEST_SCHEMA.fields if f.name in requests.columns])
    for f in REQUEST_SCHEMA.fields:
        if f.name not in full.columns:
            from pyspark.sql import functions as F

            full = full.withColumn(f.name, F.lit(None).cast(f.dataType))
    full = full.select(*[f.name for f in REQUEST_SCHEMA.fields])
    full.where("request_id <= 2").write.parquet(os.path.join(folder, "part1"))
    out, ckpt = os.path.join(scratch, "scored"), os.path.join(scratch, "sckpt")
    source = os.path.join(folder, "*")
    live.start_request_scoring(spark, intake.request_stream(spark, source), ledger, choices, out, ckpt).awaitTermination()
    full.where("request_id > 2").write.parquet(os.path.join(folder, "part2"))
    live.start_request_scoring(spark, intake.request_stream(spark, source), ledger, choices, out, ckpt).awaitTermination()
    streamed = sorted(map(tuple, live.scored_requests(spark, out).collect()))
    batch = sorted(map(tuple, score_requests(full, ledger, choices).collect()))
    assert streamed == batch and len(streamed) == 5


def test_incremental_load_of_a_whole_raw_log_equals_batch_cleaning(spark, odd):
    from pyspark.sql import functions as F

    from stoplens.operators.cleaning import clean_stop_lines, with_reject_column
    from stoplens.plans import dataset
    from stoplens.schema import DATA_COLUMNS

    streamed = dataset.incremental_stop_log_load(spark, odd)
    raw = dataset.raw_log(spark, odd).dropDuplicates(["source_file", "line_no"])
    batch = with_reject_column(clean_stop_lines(raw)).where(F.col("reject_column").isNull())
    got = sorted(map(tuple, streamed.select(*DATA_COLUMNS).collect()), key=repr)
    want = sorted(map(tuple, batch.select(*DATA_COLUMNS).collect()), key=repr)
    assert got == want
    ids = [r.id for r in streamed.select("id").collect()]
    assert len(set(ids)) == len(ids)
    assert min(ids) > dataset.ledger(spark, odd).agg(F.max("id")).first()[0]


def test_publish_manifest_counts_each_report(spark, odd):
    from stoplens.operators.reports import INSIGHT_REPORTS
    from stoplens.plans import dataset

    manifest = {r.report_name: r.row_count for r in dataset.publish_insight_reports(spark, odd).collect()}
    ledger = dataset.ledger(spark, odd)
    assert list(manifest) == list(INSIGHT_REPORTS)
    for name in ("top_drug_vehicles", "gender_by_country", "violation_rate_ranks"):
        assert manifest[name] == INSIGHT_REPORTS[name](ledger).count()


def test_csv_stream_load_numbers_lines_and_survives_restart(spark, scratch):
    import csv as csv_module

    from stoplens.schema import RAW_TEXT_COLUMNS

    folder = os.path.join(scratch, "csv-intake")
    os.makedirs(folder)

    def land(name, rows):
        with open(os.path.join(folder, name), "w", newline="") as f:
            w = csv_module.writer(f)
            w.writerow(RAW_TEXT_COLUMNS)
            for r in rows:
                w.writerow(["" if r[c] is None else r[c] for c in RAW_TEXT_COLUMNS])

    ledger = _stored(spark, scratch)
    out, ckpt = os.path.join(scratch, "csv-out"), os.path.join(scratch, "csv-ckpt")
    land("a.csv", DELIVERIES[0][1])
    incremental.start_incremental_csv_load(intake.csv_stream(spark, folder), ledger, out, ckpt).awaitTermination()
    land("c.csv", DELIVERIES[3][1])
    incremental.start_incremental_csv_load(intake.csv_stream(spark, folder), ledger, out, ckpt).awaitTermination()
    loaded = incremental.loaded_rows(out, ledger).collect()
    assert len(loaded) == 5 + 2
    ids = [r.id for r in loaded]
    assert len(set(ids)) == len(ids) and min(ids) > 12
    plates = sorted(r.vehicle_number for r in loaded)
    assert plates == sorted([f"P{i}" for i in range(1, 6)] + ["C1", "C3"])
    rejected = incremental.rejected_lines(spark, out).collect()
    assert [(os.path.basename(r.source_file), r.line_no, r.reject_column) for r in rejected] == [
        ("c.csv", 2, "vehicle_number")]


def test_a_snapshot_is_one_file_made_by_many_tasks(spark, scratch):
    made = spark.sparkContext.parallelize(range(8), 8).map(lambda _: (TaskContext.get().taskAttemptId(),)).toDF("task long")
    live._snapshot_sink(spark, scratch)(made, 0)
    written = live.latest_batch(spark, scratch, made.schema)
    assert len(written.inputFiles()) == 1
    assert len({r.task for r in written.collect()}) == 8


def test_copies_of_lines_meet_before_they_are_looked_for(spark, scratch):
    _land(scratch, "a.parquet", _file("in/a.csv", T0, 5) + _file("in/a.csv", T0, 3))
    none_loaded = spark.createDataFrame([], incremental.RANGE_SCHEMA)
    fresh = incremental.new_lines(spark.read.parquet(scratch), none_loaded)
    assert sorted(r.line_no for r in fresh.collect()) == [1, 2, 3, 4, 5]
    # Nothing is sorted or grouped between the scan and the first exchange.
    plan = fresh._jdf.queryExecution().executedPlan().toString()
    before_exchange = plan.split("FileScan")[0].rsplit("Exchange", 1)[1]
    assert "Aggregate" not in before_exchange and "Sort" not in before_exchange
