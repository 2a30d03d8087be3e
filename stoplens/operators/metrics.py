"""Dashboard numbers: headline metrics, chart data and the ledger overview.

The headline arrest and warning counts read the outcome text, not the
``is_arrested`` flag, so 'No Arrest' counts as an arrest here while the
reports count flags; ``arrest_flag_vs_outcome`` measures the gap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplens.functions import count_true
from stoplens.schema import LEDGER_COLUMNS


def _text_mentions(word: str) -> Column:
    return F.lower(F.col("stop_outcome")).contains(word)


def _headline_aggs() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("total_stops"),
        count_true(_text_mentions("arrest")).alias("total_arrests"),
        count_true(_text_mentions("warning")).alias("total_warnings"),
        count_true("drugs_related_stop").alias("total_drug_stops"),
    ]


def key_metrics(ledger: DataFrame) -> DataFrame:
    """One row: total stops, arrests, warnings and drug-related stops."""
    return ledger.agg(*_headline_aggs())


def monthly_key_metrics(ledger: DataFrame) -> DataFrame:
    """The headline metrics per country and calendar month of the stop."""
    return (
        ledger.groupBy(
            "country_name", F.trunc("stop_date", "month").alias("stop_month")
        )
        .agg(*_headline_aggs())
        .orderBy(F.col("country_name").asc_nulls_first(), F.col("stop_month").asc_nulls_first())
    )


def stops_by_violation(ledger: DataFrame) -> DataFrame:
    """Chart data: stops per exact violation text, null violations left out."""
    return (
        ledger.where(F.col("violation").isNotNull())
        .groupBy("violation")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("violation"))
    )


def violations_by_country(ledger: DataFrame) -> DataFrame:
    """Chart data: non-null violations per country, null countries left out."""
    return (
        ledger.where(F.col("country_name").isNotNull())
        .groupBy(F.col("country_name").alias("country"))
        .agg(F.count("violation").alias("violation_count"))
        .orderBy("country")
    )


def gender_distribution(ledger: DataFrame) -> DataFrame:
    """Chart data: stops per exact driver gender, null genders left out."""
    return (
        ledger.where(F.col("driver_gender").isNotNull())
        .groupBy(F.col("driver_gender").alias("gender"))
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("gender"))
    )


def ledger_overview(ledger: DataFrame) -> DataFrame:
    """Every stop with all 15 columns, by id."""
    return ledger.select(*LEDGER_COLUMNS).orderBy("id")


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: how many values are null, in the given order.

    One aggregate pass computes every count; the single result row is then
    turned into rows with ``stack``, so no per-column job is run.
    """
    counts = df.agg(*[count_true(F.col(c).isNull()).alias(c) for c in columns])
    pairs = ", ".join(f"{i}, '{c}', `{c}`" for i, c in enumerate(columns))
    return (
        counts.selectExpr(f"stack({len(columns)}, {pairs}) as (pos, column_name, null_count)")
        .orderBy("pos")
        .select("column_name", F.col("null_count").cast("long"))
    )


def ledger_null_counts(ledger: DataFrame) -> DataFrame:
    """Missing values per ledger column, in table order."""
    return null_counts(ledger, LEDGER_COLUMNS)


def arrest_flag_vs_outcome(ledger: DataFrame) -> DataFrame:
    """Stops per (is_arrested, outcome text mentions 'arrest') pair."""
    return (
        ledger.groupBy(
            "is_arrested", _text_mentions("arrest").alias("text_says_arrest")
        )
        .agg(F.count(F.lit(1)).alias("stops"))
        .orderBy(F.col("is_arrested").asc_nulls_first(), F.col("text_says_arrest").asc_nulls_first())
    )
