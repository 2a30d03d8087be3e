"""Profiles of the raw stop log and of cleaned rows, before anything is loaded.

Every profile is one aggregate pass whose single result row is reshaped with
``stack``; nothing is computed per column in a separate job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplens.functions import count_true, parse_age, parse_date, parse_time
from stoplens.functions.parsing import flag_is_readable
from stoplens.operators.cleaning import clean_stop_lines, read_raw_stop_log
from stoplens.operators.metrics import null_counts
from stoplens.operators.sequence import load_order
from stoplens.schema import DATA_COLUMNS, LEDGER_FIELDS, RAW_COLUMNS, RAW_TEXT_COLUMNS


def preview_raw_rows(raw: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` raw lines in load order, missing tokens as null.

    A top-n sort: each task keeps its n smallest rows and one task merges them.
    """
    return read_raw_stop_log(raw).orderBy(*load_order()).limit(n).select(*RAW_COLUMNS)


def raw_null_counts(raw: DataFrame) -> DataFrame:
    """Missing values per CSV column of the raw log, in table order."""
    return null_counts(read_raw_stop_log(raw), RAW_TEXT_COLUMNS)


def all_null_columns(raw: DataFrame) -> DataFrame:
    """CSV columns in which every value is missing (all of them on empty input)."""
    values = read_raw_stop_log(raw).agg(*[F.count(c).alias(c) for c in RAW_TEXT_COLUMNS])
    pairs = ", ".join(f"{i}, '{c}', `{c}`" for i, c in enumerate(RAW_TEXT_COLUMNS))
    return (
        values.selectExpr(f"stack({len(RAW_TEXT_COLUMNS)}, {pairs}) as (pos, column_name, present)")
        .where(F.col("present") == 0)
        .orderBy("pos")
        .select("column_name")
    )


def cleaned_schema_profile(raw: DataFrame) -> DataFrame:
    """Position, ledger type and present-value count of each cleaned column."""
    cleaned = clean_stop_lines(raw, keep=())
    types = dict(LEDGER_FIELDS)
    counts = cleaned.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in DATA_COLUMNS])
    rows = ", ".join(
        f"{i + 1}, '{c}', '{types[c].simpleString()}', `{c}`" for i, c in enumerate(DATA_COLUMNS)
    )
    return counts.selectExpr(
        f"stack({len(DATA_COLUMNS)}, {rows}) as (position, column_name, data_type, non_null_count)",
        "_rows as row_count",
    ).select(
        F.col("position").cast("int"), "column_name", "data_type",
        F.col("non_null_count").cast("long"), F.col("row_count").cast("long"),
    ).orderBy("position")


def _quality(name: str, present: Column, readable: Column) -> list[Column]:
    return [
        count_true(~present).alias(f"{name}__missing"),
        count_true(present & ~readable).alias(f"{name}__unreadable"),
        count_true(present & readable).alias(f"{name}__parsed"),
    ]


def raw_parse_quality(raw: DataFrame) -> DataFrame:
    """Per parsed field: values missing, present but unreadable, and parsed."""
    lines = read_raw_stop_log(raw)
    checks = {
        "stop_date": parse_date("stop_date").isNotNull(),
        "stop_time": parse_time("stop_time").isNotNull(),
        "driver_age": parse_age("driver_age").isNotNull(),
        "search_conducted": flag_is_readable("search_conducted"),
        "is_arrested": flag_is_readable("is_arrested"),
        "drugs_related_stop": flag_is_readable("drugs_related_stop"),
    }
    aggs = []
    for name, readable in checks.items():
        aggs += _quality(name, F.col(name).isNotNull(), F.coalesce(readable, F.lit(False)))
    counts = lines.agg(*aggs)
    rows = ", ".join(
        f"{i}, '{n}', `{n}__missing`, `{n}__unreadable`, `{n}__parsed`" for i, n in enumerate(checks)
    )
    return (
        counts.selectExpr(f"stack({len(checks)}, {rows}) as (pos, column_name, missing, unreadable, parsed)")
        .orderBy("pos")
        .select("column_name", *[F.col(c).cast("long") for c in ("missing", "unreadable", "parsed")])
    )



def preview_rows(df: DataFrame, n: int = 5, order_by: str | list[str] = "id") -> DataFrame:
    """The first ``n`` rows of any table in the given order (a top-n sort)."""
    keys = [order_by] if isinstance(order_by, str) else order_by
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(n)


def schema_profile(df: DataFrame) -> DataFrame:
    """Per column of any table: position, type, present values and row count.

    One aggregate pass counts every column; the result row is reshaped with
    ``stack``.
    """
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)])
    types = dict(df.dtypes)
    rows = ", ".join(
        f"{i + 1}, '{c}', '{types[c]}', `_c{i}`" for i, c in enumerate(cols)
    )
    return counts.selectExpr(
        f"stack({len(cols)}, {rows}) as (position, column_name, data_type, non_null_count)",
        "_rows as row_count",
    ).select(
        F.col("position").cast("int"), "column_name", "data_type",
        F.col("non_null_count").cast("long"), F.col("row_count").cast("long"),
    ).orderBy("position")
