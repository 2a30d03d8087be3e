"""From raw stop lines to typed ledger rows.

``read_raw_stop_log`` turns CSV missing-value tokens into nulls;
``clean_stop_lines`` parses dates, times, ages and flags exactly as the load
job does; ``split_rejects`` separates lines whose text does not fit the
ledger's column lengths. All of it is row-local expressions, so it runs in the
scan's stage with no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplens.functions import missing_to_null, parse_age, parse_date, parse_flag, parse_time
from stoplens.schema import DATA_COLUMNS, FLAG_COLUMNS, LENGTH_LIMITS, RAW_COLUMNS, RAW_TEXT_COLUMNS


def read_raw_stop_log(raw: DataFrame) -> DataFrame:
    """Raw lines with every CSV missing-value token in the text columns as null.

    Text columns absent from the input (a file without the helper columns)
    come out as null.
    """
    return raw.select(
        *[
            (missing_to_null(c) if c in raw.columns else F.lit(None).cast("string")).alias(c)
            if c in RAW_TEXT_COLUMNS else F.col(c)
            for c in RAW_COLUMNS
        ]
    )


def cleaned_columns(missing_flag_as: bool = True) -> list[Column]:
    """The 14 typed ledger data columns computed from a raw line's text.

    Expects missing values already null (``read_raw_stop_log``).
    """
    return [
        parse_date("stop_date").alias("stop_date"),
        parse_time("stop_time").alias("stop_time"),
        F.col("country_name"),
        F.col("driver_gender"),
        parse_age("driver_age").alias("driver_age"),
        F.col("driver_race"),
        F.col("violation"),
        parse_flag("search_conducted", missing_flag_as).alias("search_conducted"),
        F.coalesce(F.col("search_type"), F.lit("None")).alias("search_type"),
        F.col("stop_outcome"),
        parse_flag("is_arrested", missing_flag_as).alias("is_arrested"),
        F.col("stop_duration"),
        parse_flag("drugs_related_stop", missing_flag_as).alias("drugs_related_stop"),
        F.col("vehicle_number"),
    ]


def clean_stop_lines(raw: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no"),
                     missing_flag_as: bool = True) -> DataFrame:
    """One typed row per raw line: ``keep`` columns, then the 14 data columns.

    Dates must be real year-month-day dates, times H:m:s within a day, ages
    numbers (rounded half away from zero); flags read words and numbers, and a
    missing or unreadable flag becomes ``missing_flag_as`` (true by default,
    the ledger's historical loading rule). A missing search type becomes 'None'. The
    helper columns driver_age_raw, violation_raw and notes are dropped.
    """
    return read_raw_stop_log(raw).select(*[F.col(k) for k in keep], *cleaned_columns(missing_flag_as))


def first_overlong_column(df: DataFrame) -> Column:
    """Name of the first text column, in ledger order, longer than its limit."""
    return reduce(
        lambda acc, item: acc.when(F.char_length(item[0]) > item[1], F.lit(item[0])),
        LENGTH_LIMITS[1:],
        F.when(F.char_length(LENGTH_LIMITS[0][0]) > LENGTH_LIMITS[0][1], F.lit(LENGTH_LIMITS[0][0])),
    )


def with_reject_column(cleaned: DataFrame) -> DataFrame:
    """Adds ``reject_column``: null when every text value fits the ledger."""
    return cleaned.withColumn("reject_column", first_overlong_column(cleaned))


def rejects_of(flagged: DataFrame) -> DataFrame:
    """Rejected lines with the offending column, its value and its length."""
    value = F.coalesce(
        *[F.when(F.col("reject_column") == c, F.col(c)) for c, _ in LENGTH_LIMITS]
    )
    return flagged.where(F.col("reject_column").isNotNull()).select(
        "source_file",
        "line_no",
        "reject_column",
        value.alias("reject_value"),
        F.char_length(value).alias("value_length"),
    )


def ingest_rejects(raw: DataFrame) -> DataFrame:
    """Raw lines the load refuses because a value exceeds its column's length."""
    return rejects_of(with_reject_column(clean_stop_lines(raw)))


def loadable_lines(raw: DataFrame, keep: tuple[str, ...] = ("source_file", "line_no", "file_time")) -> DataFrame:
    """Cleaned lines whose values all fit the ledger, with ``keep`` columns."""
    flagged = with_reject_column(clean_stop_lines(raw, keep=keep))
    return flagged.where(F.col("reject_column").isNull()).select(*keep, *DATA_COLUMNS)


def check_loadable(raw: DataFrame) -> None:
    """Fail clearly when the raw lines cannot be loaded faithfully.

    Every ledger data column must be present, and in a non-empty input each
    flag column must hold at least one value: an all-missing flag column would
    otherwise load as all true. Costs one small aggregate over three columns.
    """
    absent = [c for c in DATA_COLUMNS if c not in raw.columns]
    if absent:
        raise ValueError(f"raw stop log lacks ledger column(s): {', '.join(absent)}")
    present = [F.count(missing_to_null(c)).alias(c) for c in FLAG_COLUMNS]
    row = raw.agg(F.count(F.lit(1)).alias("_rows"), *present).first()
    if row["_rows"] > 0:
        empty = [c for c in FLAG_COLUMNS if row[c] == 0]
        if empty:
            raise ValueError(f"flag column(s) with no value in a non-empty input: {', '.join(empty)}")
