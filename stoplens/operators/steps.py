"""The cleaning and loading steps one at a time, for building custom jobs.

Each step is a DataFrame-to-DataFrame function for one step of a load: drop empty columns, drop the raw helper columns, fill
the search type, parse dates and times, coerce flags, and conform to the
ledger schema. They expect raw lines whose missing-value tokens are already
null (``read_raw_stop_log``), as a CSV reader delivers them.
``clean_stop_lines`` applies the same rules in one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplens.functions import count_true, parse_age, parse_date, parse_flag, parse_time
from stoplens.schema import FLAG_COLUMNS, LEDGER_FIELDS, RAW_HELPER_COLUMNS, RAW_TEXT_COLUMNS


def drop_all_null_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``df`` without the columns (of ``columns``, default the CSV text columns)
    that hold no value. One aggregate finds them; only their names reach the
    driver."""
    candidates = [c for c in (columns or RAW_TEXT_COLUMNS) if c in df.columns]
    if not candidates:
        return df
    present = df.agg(*[F.count(c).alias(c) for c in candidates]).first()
    return df.drop(*[c for c in candidates if present[c] == 0])


def drop_raw_columns(df: DataFrame) -> DataFrame:
    """``df`` without the raw helper columns driver_age_raw and violation_raw."""
    return df.drop(*RAW_HELPER_COLUMNS)


def fill_search_type(df: DataFrame) -> DataFrame:
    """A missing search type becomes the text 'None'."""
    return df.withColumn("search_type", F.coalesce("search_type", F.lit("None")))


def parse_stop_date(df: DataFrame) -> DataFrame:
    """stop_date as a date; text that is not a real year-month-day is null."""
    return df.withColumn("stop_date", parse_date("stop_date"))


def parse_stop_time(df: DataFrame) -> DataFrame:
    """stop_time as zero-padded HH:mm:ss text; unreadable times are null."""
    return df.withColumn("stop_time", parse_time("stop_time"))


def coerce_flags(df: DataFrame, missing_as: bool = True) -> DataFrame:
    """The three flags as booleans that are never null."""
    for c in FLAG_COLUMNS:
        df = df.withColumn(c, parse_flag(c, missing_as))
    return df


def conform_schema(df: DataFrame) -> DataFrame:
    """The ledger columns present in ``df`` (id kept if there), in table order
    and types; absent data columns come back as null; other columns go."""
    out = []
    for name, dtype in LEDGER_FIELDS:
        if name not in df.columns:
            if name != "id":
                out.append(F.lit(None).cast(dtype).alias(name))
            continue
        col = F.col(name)
        if name == "driver_age" and dict(df.dtypes)[name] == "string":
            col = parse_age(name)
        out.append(col.cast(dtype).alias(name))
    return df.select(*out)


def total_stops(ledger: DataFrame) -> DataFrame:
    """One row, one column: the number of stops."""
    return ledger.agg(F.count(F.lit(1)).alias("total_stops"))


def total_arrests(ledger: DataFrame) -> DataFrame:
    """Stops whose outcome text mentions an arrest (any case)."""
    return ledger.agg(count_true(F.lower("stop_outcome").contains("arrest")).alias("total_arrests"))


def total_warnings(ledger: DataFrame) -> DataFrame:
    """Stops whose outcome text mentions a warning (any case)."""
    return ledger.agg(count_true(F.lower("stop_outcome").contains("warning")).alias("total_warnings"))


def total_drug_stops(ledger: DataFrame) -> DataFrame:
    """Drug-related stops."""
    return ledger.agg(count_true("drugs_related_stop").alias("total_drug_stops"))
