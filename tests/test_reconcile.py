"""Reconciling the ledger with the delivered stops, on small tables made up for the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F
from stoplens.plans import reconcile
from stoplens.schema import DATA_COLUMNS, LEDGER_SCHEMA, RAW_SCHEMA
from stoplens.sources.tables import read_result

MAY, JUNE = datetime.date(2022, 5, 17), datetime.date(2022, 6, 1)


def _stops(spark, rows):
    blank = dict.fromkeys(LEDGER_SCHEMA.names)
    return spark.createDataFrame([{**blank, "id": i, "country_name": c, "stop_date": d, "violation": v}
                                  for i, (c, d, v) in enumerate(rows, 1)], LEDGER_SCHEMA)


def test_empty_sides(spark, scratch):
    some, none = _stops(spark, [("USA", MAY, "DUI")]), _stops(spark, [])
    assert reconcile.reconcile_ledger(none, none, scratch + "/a").collect() == []
    assert tuple(reconcile.reconcile_ledger(some, none, scratch + "/b").first())[2:] == (1, 0, 1, 0)
    assert tuple(reconcile.reconcile_ledger(none, some, scratch + "/c").first())[2:] == (0, 1, 0, 1)


def test_only_lines_that_may_have_copies_are_brought_together(spark, monkeypatch):
    blank = dict.fromkeys(RAW_SCHEMA.names)
    rows = [{**blank, "source_file": "a.csv", "line_no": n, "file_time": datetime.datetime(2022, 5, day)}
            for n, day in [*((n, 1) for n in range(1, 1001)), (7, 1), (7, 2), (8, 1)]]
    raw, moved = spark.createDataFrame(rows, RAW_SCHEMA), []
    whole = reconcile.lines_once
    monkeypatch.setattr(reconcile, "lines_once", lambda lines: moved.append(lines) or whole(lines))
    assert sorted(r.line_no for r in reconcile.delivered_stops(raw).collect()) == list(range(1, 1001))
    assert 5 <= moved[0].count() < 50
    # With a single slot most lines may have copies; the result is the same.
    monkeypatch.setattr(reconcile, "SLOTS", 1)
    assert sorted(r.line_no for r in reconcile.delivered_stops(raw).collect()) == list(range(1, 1001))


def test_odd_texts_stay_different_and_whole(spark, scratch):
    # Texts made up of the characters that separate and escape the columns while stops are compared.
    texts = [None, "", "n", "\x1e", "\x1en", "\x1e0", "\x1e1", "\x1f", "\x1f\x1e", " ", "é"]
    log = _stops(spark, [(a, MAY, b) for a in texts for b in texts])
    none = _stops(spark, [])
    expected = sorted(map(repr, log.select(*DATA_COLUMNS).collect()))
    reconcile.reconcile_ledger(log, none, scratch + "/a")
    assert sorted(map(repr, read_result(spark, scratch + "/a/missing_stops").collect())) == expected
    reconcile.reconcile_ledger(none, log, scratch + "/b")
    assert sorted(map(repr, read_result(spark, scratch + "/b/extra_stops").collect())) == sorted(map(repr, log.collect()))
    assert reconcile.reconcile_ledger(log, log, scratch + "/c").agg(F.sum("missing_stops"), F.sum("extra_stops")).first() == (0, 0)
