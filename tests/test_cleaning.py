"""Raw stop lines: missing tokens, parsing, rejects and load checks."""

from __future__ import annotations

import datetime

import pytest

from stoplens.operators import cleaning, profiling
from stoplens.schema import RAW_SCHEMA

# Four invented raw lines with typical defects.
RAW = [
    ("f1.csv", 1, datetime.datetime(2020, 1, 6, 8, 0), "2020-01-05", "09:05:00", "Canada", "M", "27", "27", "White",
     "Too fast", "Speeding", "TRUE", "Frisk", "Arrest", "TRUE", "0-15 Min", "FALSE", "V1", None),
    ("f1.csv", 2, datetime.datetime(2020, 1, 6, 8, 0), "2020-1-5", "0:05:00", "USA", "F", "31", "31.0", "Black",
     "Belt", "Seatbelt", "False", None, "Warning", "False", "16-30 Min", "False", "V2", ""),
    ("f1.csv", 3, datetime.datetime(2020, 1, 6, 8, 0), "2020-02-30", "24:00:00", "India", "M", "", "NA", "Asian",
     "Drunk", "DUI", "true", 'Boot, "full"', "Ticket", "", "30+ Min", "true", "V3", None),
    ("f1.csv", 4, datetime.datetime(2020, 1, 6, 8, 0), "01/05/2020", "12:30", "N/A", "F", "45", "45", "Other",
     "Light", "Signal", "FALSE", "None", "Ticket", "FALSE", "0-15 Min", "FALSE", "V4 / TRAILER 4V 12345678", None),
]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(RAW, RAW_SCHEMA)


def test_clean_stop_lines(raw):
    got = {r.line_no: r for r in cleaning.clean_stop_lines(raw).collect()}
    assert (got[1].stop_date, got[1].stop_time, got[1].driver_age, got[1].is_arrested) == (
        datetime.date(2020, 1, 5), "09:05:00", 27, True)
    assert (got[2].stop_date, got[2].stop_time, got[2].driver_age, got[2].search_type, got[2].is_arrested) == (
        datetime.date(2020, 1, 5), "00:05:00", 31, "None", False)
    # Impossible date and time become null; a missing flag loads as true.
    assert (got[3].stop_date, got[3].stop_time, got[3].driver_age, got[3].search_type, got[3].is_arrested) == (
        None, None, None, 'Boot, "full"', True)
    assert (got[4].stop_date, got[4].stop_time, got[4].country_name, got[4].search_type) == (
        None, None, None, "None")


def test_missing_tokens_are_exact(spark):
    df = spark.createDataFrame(
        [("f", 1, None, v) + (None,) * 16 for v in ["NA", " NA", "na", "", "None", "nan", "x"]], RAW_SCHEMA
    )
    got = [r.stop_date for r in cleaning.read_raw_stop_log(df).orderBy("stop_time").collect()]
    assert sorted(v for v in got if v is not None) == [" NA", "na", "x"]


def test_rejects_name_first_overlong_column(raw):
    rejects = [tuple(r) for r in cleaning.ingest_rejects(raw).collect()]
    assert rejects == [("f1.csv", 4, "vehicle_number", "V4 / TRAILER 4V 12345678", 24)]


def test_profiles(raw):
    nulls = dict((r.column_name, r.null_count) for r in profiling.raw_null_counts(raw).collect())
    assert nulls["notes"] == 4 and nulls["driver_age_raw"] == 1 and nulls["search_type"] == 2
    assert [r.column_name for r in profiling.all_null_columns(raw).collect()] == ["notes"]
    profile = profiling.cleaned_schema_profile(raw).collect()
    assert [r.position for r in profile] == list(range(1, 15))
    assert all(r.row_count == 4 for r in profile)
    by_name = {r.column_name: r for r in profile}
    assert by_name["search_type"].non_null_count == 4 and by_name["stop_date"].non_null_count == 2
    quality = {r.column_name: (r.missing, r.unreadable, r.parsed) for r in profiling.raw_parse_quality(raw).collect()}
    assert quality["stop_date"] == (0, 2, 2)
    assert quality["driver_age"] == (1, 0, 3)
    assert quality["is_arrested"] == (1, 0, 3)


def test_empty_input_lists_every_column_as_empty(raw):
    assert len(profiling.all_null_columns(raw.limit(0)).collect()) == 17


def test_check_loadable_refuses_missing_column_and_empty_flag(raw):
    with pytest.raises(ValueError, match="violation"):
        cleaning.check_loadable(raw.drop("violation"))
    from pyspark.sql import functions as F

    with pytest.raises(ValueError, match="is_arrested"):
        cleaning.check_loadable(raw.withColumn("is_arrested", F.lit("NA")))
    cleaning.check_loadable(raw)
    cleaning.check_loadable(raw.limit(0))


def test_cleaning_is_idempotent_on_raw_reading(raw):
    once = cleaning.read_raw_stop_log(raw)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(
        map(tuple, cleaning.read_raw_stop_log(once).collect()), key=repr)
