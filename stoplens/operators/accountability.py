"""Accountability to the public: who is searched, what searches find, and a release without drivers' details."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stoplens.functions import count_true, fold_text, hour_of, pct
from stoplens.functions.text import OUTER_SPACE
from stoplens.operators.reports import age_band, night_or_day

# What makes stops alike, whatever the driver's race.
CIRCUMSTANCES = ["country_name", "violation", "driver_gender", "age_group", "time_period"]
# What others could know a driver by; released stops share it with several vehicles.
RECOGNISABLE = ["stop_year", "country_name", "age_group", "driver_gender", "driver_race"]


def search_disparity_by_race(ledger: DataFrame) -> DataFrame:
    """Searches per driver race against those expected from stops in like circumstances.

    A stop's expected search is the share searched among all stops equal in
    ``CIRCUMSTANCES``. All steps after the first aggregate work on counts.
    """
    counts = (
        ledger.withColumn("age_group", age_band(F.col("driver_age")))
        .withColumn("time_period", night_or_day(hour_of("stop_time")))
        .groupBy("driver_race", *CIRCUMSTANCES)
        .agg(
            F.count(F.lit(1)).alias("stops"),
            count_true("search_conducted").alias("searches"),
            count_true(F.col("search_conducted") & F.col("drugs_related_stop")).alias("drug_finds"),
        )
    )
    alike = counts.groupBy(*CIRCUMSTANCES).agg(
        F.collect_list(F.struct("driver_race", "stops", "searches", "drug_finds")).alias("races"),
        (F.sum("searches") / F.sum("stops")).alias("share"),
    )
    return (
        alike.select("share", F.inline("races"))
        .groupBy("driver_race")
        .agg(
            F.sum("stops").alias("stops"),
            F.sum("searches").alias("searches"),
            F.sum(F.col("stops") * F.col("share")).alias("expected_searches"),
            F.sum("drug_finds").alias("drug_finds"),
        )
        .select(
            "driver_race", "stops", "searches", "expected_searches",
            F.try_divide("searches", "expected_searches").alias("search_ratio"),
            "drug_finds",
            F.try_divide("drug_finds", "searches").alias("hit_rate"),
        )
    )


def public_stop_release(ledger: DataFrame, k: int = 5) -> DataFrame:
    """Stops without identifying details, where at least ``k`` vehicles look alike.

    Stops equal in ``RECOGNISABLE`` are released together or not at all. Plates
    that differ only in case or outer white space are one vehicle.
    """
    stops = ledger.select(
        F.year("stop_date").cast("long").alias("stop_year"), "country_name",
        age_band(F.col("driver_age")).alias("age_group"), "driver_gender", "driver_race",
        "violation", "search_conducted", "drugs_related_stop", "stop_outcome", "is_arrested", "vehicle_number",
    )
    released = (
        stops.select(*RECOGNISABLE, fold_text("vehicle_number").alias("vehicle"))
        .groupBy(*RECOGNISABLE)
        .agg(F.count_distinct("vehicle").alias("vehicles"))
        .where(F.col("vehicles") >= k)
    )
    same = F.lit(True)
    for name in RECOGNISABLE:
        same = same & stops[name].eqNullSafe(released[name])
    return stops.join(released, same, "left_semi").drop("vehicle_number")


def search_type_yield(ledger: DataFrame) -> DataFrame:
    """How often each type of search comes with drugs or an arrest.

    ``search_type`` may list several types between commas: the search counts
    once for each different one, and as 'None' if it names none.
    """
    named = F.array_distinct(F.filter(
        F.transform(F.split("search_type", ","), lambda t: F.regexp_replace(t, OUTER_SPACE, "")), lambda t: t != ""))
    types = F.when(F.size(named) > 0, named).otherwise(F.array(F.lit("None")))
    return (
        ledger.where(F.col("search_conducted"))
        .groupBy("search_type")
        .agg(F.count(F.lit(1)).alias("_n"), count_true("drugs_related_stop").alias("_drugs"), count_true("is_arrested").alias("_arrests"))
        .select(F.explode(types).alias("search_type"), "_n", "_drugs", "_arrests")
        .groupBy("search_type")
        .agg(F.sum("_n").alias("searches"), F.sum("_drugs").alias("drug_finds"), F.sum("_arrests").alias("arrests"))
        .withColumn("drug_rate", pct(F.col("drug_finds"), F.col("searches")))
        .withColumn("arrest_rate", pct(F.col("arrests"), F.col("searches")))
        .orderBy(F.desc("drug_rate"), "search_type")
    )
