"""The twenty fixed insight reports over the stop ledger.

Each report groups the ledger, counts rows and flags, and turns counts into
exact percentages (``pct``). Text keys compare exactly and a null key is its
own group unless a report says otherwise. Every sort ends with the group keys,
so reports with a row limit are deterministic. All aggregations are two-phase
(map-side partial counts, then a shuffle of one row per key and task), so a hot
key costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stoplens.functions import count_true, hour_of, leading_number, pct

# Column of a summarised ledger that tells how many stops a row stands for.
WEIGHT = "_stops"


def summarise(ledger: DataFrame, *columns: str) -> DataFrame:
    """One row per combination of ``columns``, counted; reports that need no others give the same on it."""
    return ledger.groupBy(*columns).agg(_rows(ledger).alias(WEIGHT))


def _rows(ledger: DataFrame) -> Column:
    return F.sum(WEIGHT) if WEIGHT in ledger.columns else F.count(F.lit(1))


def _true(ledger: DataFrame, flag: str) -> Column:
    return F.sum(F.when(F.col(flag), F.col(WEIGHT)).otherwise(0)) if WEIGHT in ledger.columns else count_true(flag)


def _mean(ledger: DataFrame, value: Column) -> Column:
    if WEIGHT not in ledger.columns:
        return F.avg(value)
    return F.sum(value * F.col(WEIGHT)) / F.sum(F.when(value.isNotNull(), F.col(WEIGHT)))


def _asc(c: str) -> Column:
    return F.col(c).asc_nulls_first()


def _desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def top_drug_vehicles(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k vehicles with the most drug-related stops."""
    return (
        ledger.where(F.col("drugs_related_stop"))
        .groupBy("vehicle_number")
        .agg(_rows(ledger).alias("stop_count"))
        .orderBy(_desc("stop_count"), _asc("vehicle_number"))
        .limit(k)
    )


def top_searched_vehicles(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k vehicles searched most often."""
    return (
        ledger.where(F.col("search_conducted"))
        .groupBy("vehicle_number")
        .agg(_rows(ledger).alias("search_count"))
        .orderBy(_desc("search_count"), _asc("vehicle_number"))
        .limit(k)
    )


def age_band(age: Column) -> Column:
    """Driver age band; ages over 60 and unknown ages fall in '60+'."""
    return (
        F.when(age < 18, "Under 18")
        .when(age.between(18, 25), "18-25")
        .when(age.between(26, 40), "26-40")
        .when(age.between(41, 60), "41-60")
        .otherwise("60+")
    )


def arrest_rate_by_age_group(ledger: DataFrame) -> DataFrame:
    """Stops, arrests and arrest rate per driver age band."""
    return (
        ledger.groupBy(age_band(F.col("driver_age")).alias("age_group"))
        .agg(_rows(ledger).alias("total_stops"), _true(ledger, "is_arrested").alias("total_arrests"))
        .withColumn("arrest_rate", pct(F.col("total_arrests"), F.col("total_stops")))
        .orderBy(_desc("arrest_rate"), _asc("age_group"))
    )


def gender_by_country(ledger: DataFrame) -> DataFrame:
    """Stops per (country, gender) pair."""
    return (
        ledger.groupBy("country_name", "driver_gender")
        .agg(_rows(ledger).alias("stop_count"))
        .orderBy(_asc("country_name"), _asc("driver_gender"))
    )


def search_rate_by_race_gender(ledger: DataFrame) -> DataFrame:
    """Share of stops with a search per (race, gender) pair."""
    return (
        ledger.groupBy("driver_race", "driver_gender")
        .agg(_rows(ledger).alias("total_stops"), _true(ledger, "search_conducted").alias("total_searches"))
        .withColumn("search_rate", pct(F.col("total_searches"), F.col("total_stops")))
        .orderBy(_desc("search_rate"), _asc("driver_race"), _asc("driver_gender"))
    )


def part_of_day(hour: Column) -> Column:
    """Morning 5-11, Afternoon 12-16, Evening 17-20, otherwise (or unknown) Night."""
    return (
        F.when(hour.between(5, 11), "Morning")
        .when(hour.between(12, 16), "Afternoon")
        .when(hour.between(17, 20), "Evening")
        .otherwise("Night")
    )


def stops_by_time_of_day(ledger: DataFrame) -> DataFrame:
    """Stops per part of the day."""
    return (
        ledger.groupBy(part_of_day(hour_of("stop_time")).alias("time_of_day"))
        .agg(_rows(ledger).alias("total_stops"))
        .orderBy(_desc("total_stops"), _asc("time_of_day"))
    )


def avg_duration_by_violation(ledger: DataFrame) -> DataFrame:
    """Mean leading number of the duration label per violation, unrounded."""
    return (
        ledger.groupBy("violation")
        .agg(_mean(ledger, leading_number("stop_duration")).alias("avg_duration"))
        .orderBy(_desc("avg_duration"), _asc("violation"))
    )


def night_or_day(hour: Column) -> Column:
    """Night is 20:00-05:59; every other hour, and an unknown one, is Day."""
    return F.when((hour >= 20) | (hour < 6), "Night").otherwise("Day")


def night_vs_day_arrests(ledger: DataFrame) -> DataFrame:
    """Stops, arrests and arrest rate for night and day stops."""
    return (
        ledger.groupBy(night_or_day(hour_of("stop_time")).alias("time_period"))
        .agg(_rows(ledger).alias("total_stops"), _true(ledger, "is_arrested").alias("arrests"))
        .withColumn("arrest_rate", pct(F.col("arrests"), F.col("total_stops")))
        .orderBy(_asc("time_period"))
    )


def _violation_rates(ledger: DataFrame) -> DataFrame:
    counts = ledger.groupBy("violation").agg(
        _rows(ledger).alias("_n"),
        _true(ledger, "search_conducted").alias("_s"),
        _true(ledger, "is_arrested").alias("_a"),
    )
    return counts.select(
        "violation",
        pct(F.col("_s"), F.col("_n")).alias("search_rate"),
        pct(F.col("_a"), F.col("_n")).alias("arrest_rate"),
    )


def violation_search_arrest_rates(ledger: DataFrame) -> DataFrame:
    """Search rate and arrest rate per violation, highest first."""
    return _violation_rates(ledger).orderBy(
        _desc("search_rate"), _desc("arrest_rate"), _asc("violation")
    )


def young_driver_violations(ledger: DataFrame, under: int = 25) -> DataFrame:
    """Stops per violation among drivers younger than ``under``."""
    return (
        ledger.where(F.col("driver_age") < under)
        .groupBy("violation")
        .agg(_rows(ledger).alias("count"))
        .orderBy(_desc("count"), _asc("violation"))
    )


def least_escalated_violations(ledger: DataFrame, k: int = 5) -> DataFrame:
    """The k violations with the lowest search, then arrest, rates."""
    return (
        _violation_rates(ledger)
        .orderBy(_asc("search_rate"), _asc("arrest_rate"), _asc("violation"))
        .limit(k)
    )


def drug_rate_by_country(ledger: DataFrame) -> DataFrame:
    """Share of drug-related stops per country."""
    return (
        ledger.groupBy("country_name")
        .agg(_rows(ledger).alias("total_stops"), _true(ledger, "drugs_related_stop").alias("drug_stops"))
        .withColumn("drug_rate", pct(F.col("drug_stops"), F.col("total_stops")))
        .orderBy(_desc("drug_rate"), _asc("country_name"))
    )


def arrest_rate_by_country_violation(ledger: DataFrame) -> DataFrame:
    """Arrest rate per (country, violation) pair."""
    return (
        ledger.groupBy("country_name", "violation")
        .agg(_rows(ledger).alias("total"), _true(ledger, "is_arrested").alias("arrests"))
        .withColumn("arrest_rate", pct(F.col("arrests"), F.col("total")))
        .orderBy(_asc("country_name"), _desc("arrest_rate"), _asc("violation"))
    )


def searches_by_country(ledger: DataFrame) -> DataFrame:
    """Stops with a search per country; countries without one are absent."""
    return (
        ledger.where(F.col("search_conducted"))
        .groupBy("country_name")
        .agg(_rows(ledger).alias("searches"))
        .orderBy(_desc("searches"), _asc("country_name"))
    )


def yearly_country_trend(ledger: DataFrame) -> DataFrame:
    """Stops and arrests per country and year, with running totals.

    The running sums are a window over the yearly aggregate (one row per
    country and year), never over raw stops. The unknown year sorts first and
    so enters every running total of its country.
    """
    yearly = ledger.groupBy(
        "country_name", F.year("stop_date").cast("long").alias("stop_year")
    ).agg(_rows(ledger).alias("total_stops"), _true(ledger, "is_arrested").alias("total_arrests"))
    running = (
        Window.partitionBy("country_name")
        .orderBy(_asc("stop_year"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        yearly.select(
            "country_name",
            "stop_year",
            "total_stops",
            "total_arrests",
            pct(F.col("total_arrests"), F.col("total_stops")).alias("arrest_rate_percent"),
            F.sum("total_stops").over(running).alias("cumulative_stops"),
            F.sum("total_arrests").over(running).alias("cumulative_arrests"),
        )
        .orderBy(_asc("country_name"), _asc("stop_year"))
    )


def violation_trends_by_age_race(ledger: DataFrame) -> DataFrame:
    """Stops per (race, exact age, violation), rows with a null key left out.

    Written as one aggregate: joining the ledger to its own counts and taking
    distinct rows, as a SQL text might, gives the same rows at twice the cost.
    """
    keys = ["driver_race", "driver_age", "violation"]
    return (
        ledger.dropna(subset=keys)
        .groupBy(*keys)
        .agg(_rows(ledger).alias("total_violations"))
        .orderBy(_asc("driver_race"), _desc("total_violations"), _asc("driver_age"), _asc("violation"))
    )


def stops_by_year_month_hour(ledger: DataFrame) -> DataFrame:
    """Stops per observed (year, month, hour) combination."""
    return (
        ledger.groupBy(
            F.year("stop_date").cast("long").alias("year"),
            F.month("stop_date").cast("long").alias("month"),
            hour_of("stop_time").cast("long").alias("hour"),
        )
        .agg(_rows(ledger).alias("total_stops"))
        .orderBy(_asc("year"), _asc("month"), _asc("hour"))
    )


def violation_rate_ranks(ledger: DataFrame) -> DataFrame:
    """Violation search and arrest rates with their dense ranks.

    The ranks are windows over the per-violation aggregate, whose size is the
    number of distinct violation texts, not the number of stops.
    """
    rates = _violation_rates(ledger)
    by_search = Window.orderBy(_desc("search_rate"))
    by_arrest = Window.orderBy(_desc("arrest_rate"))
    return rates.select(
        "violation",
        "search_rate",
        "arrest_rate",
        F.dense_rank().over(by_search).cast("long").alias("search_rank"),
        F.dense_rank().over(by_arrest).cast("long").alias("arrest_rank"),
    ).orderBy(_asc("violation"))


def demographics_by_country(ledger: DataFrame) -> DataFrame:
    """Stops per (country, exact age, gender, race)."""
    keys = ["country_name", "driver_age", "driver_gender", "driver_race"]
    return (
        ledger.groupBy(*keys)
        .agg(_rows(ledger).alias("count"))
        .orderBy(*[_asc(k) for k in keys])
    )


def top_arrest_violations(ledger: DataFrame, k: int = 5) -> DataFrame:
    """The k violations with the highest arrest rates, no minimum size."""
    return (
        ledger.groupBy("violation")
        .agg(_rows(ledger).alias("total"), _true(ledger, "is_arrested").alias("arrests"))
        .withColumn("arrest_rate", pct(F.col("arrests"), F.col("total")))
        .orderBy(_desc("arrest_rate"), _asc("violation"))
        .limit(k)
    )


# The twenty reports in the order the insights page lists them.
INSIGHT_REPORTS = {
    "top_drug_vehicles": top_drug_vehicles,
    "top_searched_vehicles": top_searched_vehicles,
    "arrest_rate_by_age_group": arrest_rate_by_age_group,
    "gender_by_country": gender_by_country,
    "search_rate_by_race_gender": search_rate_by_race_gender,
    "stops_by_time_of_day": stops_by_time_of_day,
    "avg_duration_by_violation": avg_duration_by_violation,
    "night_vs_day_arrests": night_vs_day_arrests,
    "violation_search_arrest_rates": violation_search_arrest_rates,
    "young_driver_violations": young_driver_violations,
    "least_escalated_violations": least_escalated_violations,
    "drug_rate_by_country": drug_rate_by_country,
    "arrest_rate_by_country_violation": arrest_rate_by_country_violation,
    "searches_by_country": searches_by_country,
    "yearly_country_trend": yearly_country_trend,
    "violation_trends_by_age_race": violation_trends_by_age_race,
    "stops_by_year_month_hour": stops_by_year_month_hour,
    "violation_rate_ranks": violation_rate_ranks,
    "demographics_by_country": demographics_by_country,
    "top_arrest_violations": top_arrest_violations,
}
