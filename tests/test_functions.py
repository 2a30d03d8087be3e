"""Column expressions: exact percentages, lenient parsing, display formats."""

from __future__ import annotations

import datetime
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stoplens.functions import (
    fold_text,
    leading_number,
    long_date,
    parse_age,
    parse_date,
    parse_flag,
    parse_time,
    pct,
    twelve_hour_time,
)
from stoplens.functions.parsing import flag_is_readable


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_pct_rounds_half_away_from_zero_exactly(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 5), (1, 8)], "a long, b long")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    assert got == [14.38, 33.33, 66.67, 0.0, 12.5]


def test_pct_of_zero_whole_is_null(spark):
    df = spark.createDataFrame([(0, 0)], "a long, b long")
    assert df.select(pct(F.col("a"), F.col("b"))).first()[0] is None


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=1, max_size=30))
def test_pct_matches_exact_rational_rounding(spark, pairs):
    pairs = [(min(a, b), b) for a, b in pairs]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    for (a, b), value in zip(pairs, got):
        exact = Fraction(100 * a, b)
        rounded = (Decimal(exact.numerator) / Decimal(exact.denominator)).quantize(
            Decimal("0.01"), rounding=ROUND_HALF_UP
        )
        # The Decimal division above carries 28 digits, enough for these sizes.
        assert value == float(rounded)


def test_leading_number_reads_the_start_of_a_label(spark):
    values = ["0-15 Min", "16-30 Min", "30+ Min", "12", "-3x", "1e2x", "abc", "", None, "  7 min", ".5h"]
    got = _one(spark, leading_number("v"), values)
    assert got == [0.0, 16.0, 30.0, 12.0, -3.0, 100.0, 0.0, 0.0, None, 7.0, 0.5]


def test_parse_date_needs_a_real_year_month_day(spark):
    values = ["2020-01-05", "2020-1-5", "2020-02-30", "01/05/2020", "2020-001-05", "2020", "1919-03-02", None]
    got = _one(spark, parse_date("v"), values)
    assert got == [
        datetime.date(2020, 1, 5), datetime.date(2020, 1, 5), None, None, None, None,
        datetime.date(1919, 3, 2), None,
    ]


def test_parse_time_pads_and_checks_ranges(spark):
    values = ["09:05:00", "0:05:00", "24:00:00", "12:30", "9:5:7", "23:59:60", "7:61:00", None]
    got = _one(spark, parse_time("v"), values)
    assert got == ["09:05:00", "00:05:00", None, None, "09:05:07", None, None, None]


def test_parse_age_rounds_half_away_from_zero(spark):
    values = ["27", "27.0", "27.5", "-2.5", "unknown", "104", None]
    got = _one(spark, parse_age("v"), values)
    assert got == [27, 27, 28, -3, None, 104, None]


def test_parse_flag_words_numbers_and_missing(spark):
    values = ["True", " FALSE ", "yes", "n", "1", "0", "2", "0.0", "?", None, "T"]
    got = _one(spark, parse_flag("v"), values)
    assert got == [True, False, True, False, True, False, True, False, True, True, True]
    got_strict = _one(spark, parse_flag("v", missing_as=False), ["?", None])
    assert got_strict == [False, False]


def test_display_formats(spark):
    assert _one(spark, twelve_hour_time("v"), ["00:05:00", "12:05:00", "23:59:59"]) == [
        "12:05 AM", "12:05 PM", "11:59 PM",
    ]
    assert _one(spark, long_date("v"), [datetime.date(2020, 1, 5)], "v date") == ["January 05, 2020"]


def test_fold_text_trims_unicode_space_and_lowers(spark):
    assert _one(spark, fold_text("v"), [" Speeding", "SPEEDING ", "D.U.I."]) == [
        "speeding", "speeding", "d.u.i.",
    ]


def test_only_plain_numbers_are_flags(spark):
    rows = spark.createDataFrame([("0d",), ("0x0p0",), ("0.0",), ("-2",), ("0e1",)], "v string")
    got = [tuple(r) for r in rows.select(parse_flag("v"), flag_is_readable("v")).collect()]
    assert got == [(True, False), (True, False), (False, True), (True, True), (False, True)]
