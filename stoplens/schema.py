"""Column names, types and fixed values of the stop ledger and its inputs."""

from __future__ import annotations

from pyspark.sql import types as T

# The ledger's 15 columns in table order, with their Spark types.
LEDGER_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("stop_date", T.DateType()),
    ("stop_time", T.StringType()),
    ("country_name", T.StringType()),
    ("driver_gender", T.StringType()),
    ("driver_age", T.IntegerType()),
    ("driver_race", T.StringType()),
    ("violation", T.StringType()),
    ("search_conducted", T.BooleanType()),
    ("search_type", T.StringType()),
    ("stop_outcome", T.StringType()),
    ("is_arrested", T.BooleanType()),
    ("stop_duration", T.StringType()),
    ("drugs_related_stop", T.BooleanType()),
    ("vehicle_number", T.StringType()),
]
LEDGER_COLUMNS = [name for name, _ in LEDGER_FIELDS]
LEDGER_SCHEMA = T.StructType(
    [T.StructField(n, t, n != "id") for n, t in LEDGER_FIELDS]
)
# Every ledger column but the surrogate key: what a stop "is".
DATA_COLUMNS = LEDGER_COLUMNS[1:]

FLAG_COLUMNS = ["search_conducted", "is_arrested", "drugs_related_stop"]

# Ledger text columns and their maximum lengths in characters.
LENGTH_LIMITS: list[tuple[str, int]] = [
    ("country_name", 100),
    ("driver_gender", 10),
    ("driver_race", 50),
    ("violation", 50),
    ("search_type", 100),
    ("stop_outcome", 50),
    ("stop_duration", 20),
    ("vehicle_number", 20),
]

# Raw stop log: delivery metadata plus every CSV field as text.
RAW_META_FIELDS: list[tuple[str, T.DataType]] = [
    ("source_file", T.StringType()),
    ("line_no", T.LongType()),
    ("file_time", T.TimestampType()),
]
RAW_TEXT_COLUMNS = [
    "stop_date",
    "stop_time",
    "country_name",
    "driver_gender",
    "driver_age_raw",
    "driver_age",
    "driver_race",
    "violation_raw",
    "violation",
    "search_conducted",
    "search_type",
    "stop_outcome",
    "is_arrested",
    "stop_duration",
    "drugs_related_stop",
    "vehicle_number",
    "notes",
]
RAW_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in RAW_META_FIELDS]
    + [T.StructField(n, T.StringType(), True) for n in RAW_TEXT_COLUMNS]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
# Raw columns that only carry the officer's first notes, which loading drops.
RAW_HELPER_COLUMNS = ["driver_age_raw", "violation_raw"]

# Load order of raw lines: landing time, then file, then line.
LOAD_ORDER = ["file_time", "source_file", "line_no"]

# CSV missing-value tokens (the pandas defaults); an exact match becomes null.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Flag words, compared after trimming and lower-casing.
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0"]

# Keys on which a prediction request matches past stops.
MATCH_KEYS = [
    "driver_gender",
    "driver_age",
    "search_conducted",
    "stop_duration",
    "drugs_related_stop",
    "vehicle_number",
]
# Predictions when no past stop matches (lower case, as the form shows them).
FALLBACK_OUTCOME = "warning"
FALLBACK_VIOLATION = "speeding"

# Age range the prediction form accepts.
FORM_MIN_AGE = 16
FORM_MAX_AGE = 100

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("submitted_at", T.TimestampType(), True),
        T.StructField("stop_date", T.DateType(), True),
        T.StructField("stop_time", T.StringType(), True),
        T.StructField("country_name", T.StringType(), True),
        T.StructField("driver_gender", T.StringType(), True),
        T.StructField("driver_age", T.IntegerType(), True),
        T.StructField("driver_race", T.StringType(), True),
        T.StructField("search_conducted", T.BooleanType(), True),
        T.StructField("search_type", T.StringType(), True),
        T.StructField("drugs_related_stop", T.BooleanType(), True),
        T.StructField("stop_duration", T.StringType(), True),
        T.StructField("vehicle_number", T.StringType(), True),
    ]
)

