"""Numbering and per-vehicle sequences with a hot key holding a third of the rows.

The rows (files, plates, dates) are made up for the tests; results are
compared with a brute-force computation in plain Python.
"""

from __future__ import annotations

import datetime
import random

from pyspark.sql import functions as F

from stoplens.operators import quality, vehicles
from stoplens.schema import LEDGER_SCHEMA


def _raw_keys(spark, n=3000, seed=7):
    rng = random.Random(seed)
    base = datetime.datetime(2021, 1, 1)
    rows = []
    for i in range(n):
        f = rng.randrange(40)
        rows.append((f"incoming/f{f:03d}.csv", rng.randrange(1, 50), base + datetime.timedelta(days=f)))
    # One line delivered a thousand times: a third of all rows share one key.
    rows += [("incoming/hot.csv", 1, base + datetime.timedelta(days=3))] * (n // 2)
    return spark.createDataFrame(rows, "source_file string, line_no long, file_time timestamp")


def _ledger_with_hot_plate(spark, n=2500, seed=11):
    rng = random.Random(seed)
    rows = []
    for i in range(1, n + 1):
        plate = "UNREGISTERED" if rng.random() < 0.35 else f"P{rng.randrange(300)}"
        if rng.random() < 0.03:
            plate = None
        day = None if rng.random() < 0.03 else datetime.date(2020, 1, 1) + datetime.timedelta(days=rng.randrange(60))
        time = None if rng.random() < 0.2 else f"{rng.randrange(24):02d}:00:00"
        rows.append((i, day, time, "USA", "M", 30, "White", "Speeding", False, "None", "Warning", False,
                     "0-15 Min", False, plate))
    return spark.createDataFrame(rows, LEDGER_SCHEMA), rows


def test_vehicle_intervals_match_brute_force(spark):
    ledger, rows = _ledger_with_hot_plate(spark)
    # Seven ranges, so the frequent plate spans several of them.
    got = {r.id: (r.stop_index, r.days_since_previous)
           for r in vehicles.vehicle_stop_intervals(ledger, partitions=7).collect()}
    expected = {}
    by_plate = {}
    for r in rows:
        if r[14] is not None and r[1] is not None:
            by_plate.setdefault(r[14], []).append(r)
    for plate, stops in by_plate.items():
        stops.sort(key=lambda r: (r[1], r[2] is not None, r[2] or "", r[0]))
        prev = None
        for i, r in enumerate(stops, start=1):
            expected[r[0]] = (i, None if prev is None else (r[1] - prev).days)
            prev = r[1]
    assert got == expected


def test_dedupe_keeps_first_load_and_is_idempotent(spark):
    ledger, rows = _ledger_with_hot_plate(spark, n=300)
    copies = ledger.withColumn("id", F.col("id") + 10_000)
    doubled = ledger.unionByName(copies).unionByName(ledger.where("id % 7 = 0").withColumn("id", F.col("id") + 20_000))
    once = quality.dedupe_ledger_rows(doubled)
    assert sorted(r.id for r in once.collect()) == sorted(r[0] for r in rows
                                                          if r[0] not in _later_copies(rows))
    twice = quality.dedupe_ledger_rows(once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))
    sets = quality.duplicate_stops(doubled).collect()
    pairs = sorted(map(tuple, quality.copies_of_stops(doubled).collect()))
    assert pairs == sorted((s.first_id, i) for s in sets for i in s.ids[1:])
    removed = sum(r.copies - 1 for r in sets)
    assert removed == doubled.count() - once.count()
    assert all(r.ids == sorted(r.ids) and r.first_id == r.ids[0] for r in sets)


def _later_copies(rows):
    seen, later = {}, set()
    for r in sorted(rows):
        key = r[1:]
        if key in seen:
            later.add(r[0])
        else:
            seen[key] = r[0]
    return later
