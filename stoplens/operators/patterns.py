"""Patterns worth a closer look: unusual days, and circumstances in which arrests are frequent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stoplens.functions import count_true, hour_of
from stoplens.operators.reports import age_band, part_of_day
from stoplens.session import checkpoint_root


def unusual_stop_days(ledger: DataFrame, window: int = 28, threshold: int = 3) -> DataFrame:
    """Days on which a country's stops were far from those of the ``window`` days before.

    Far is more than ``threshold`` times their standard deviation, compared in
    whole numbers. Days without stops count 0; only counts per day are windowed.
    """
    days = ledger.where(F.col("stop_date").isNotNull()).groupBy("country_name", "stop_date").agg(F.count(F.lit(1)).alias("stops"))
    by_day = Window.partitionBy("country_name").orderBy("stop_date")
    following = F.coalesce(F.date_sub(F.lead("stop_date").over(by_day), 1), F.col("stop_date"))
    calendar = days.withColumn("until", following).select(
        "country_name", F.explode(F.sequence("stop_date", "until")).alias("day"),
        F.when(F.col("day") == F.col("stop_date"), F.col("stops")).otherwise(0).alias("stops"))
    before = by_day.rowsBetween(-window, -1)
    exact = F.col("stops").cast("decimal(18,0)")
    seen = calendar.withColumnRenamed("day", "stop_date").select(
        "*", F.count("*").over(before).alias("days"), F.sum(exact).over(before).alias("total"),
        F.sum(exact * exact).over(before).alias("squares"))
    # Both sides of the comparison times window.
    off = (exact * window - F.col("total")).cast("decimal(19,0)")
    spread = (F.col("squares") * window - F.col("total") * F.col("total")).cast("decimal(38,0)")
    return seen.where((F.col("days") == window) & (off * off > spread * threshold**2)).select(
        "country_name", "stop_date", "stops", (F.col("total").cast("double") / window).alias("usual_stops"),
        F.when(spread > 0, off.cast("double") / F.sqrt(spread.cast("double"))).alias("score"))


def _conditions() -> Column:
    """What is known of a stop and its driver, as sorted texts ``column=value``."""
    known = {c: F.col(c) for c in ("country_name", "driver_gender", "driver_race", "violation", "stop_duration")}
    known |= {c: F.col(c).cast("string") for c in ("search_conducted", "drugs_related_stop")}
    known |= {"age_group": age_band(F.col("driver_age")), "time_of_day": part_of_day(hour_of("stop_time"))}
    return F.array_sort(F.array_compact(F.array(*(F.concat(F.lit(f"{c}="), value) for c, value in known.items()))))


def _counted(kinds: DataFrame, chosen: Column, enough: Column) -> DataFrame:
    """Stops and arrests for each of the ``chosen`` lists of conditions that holds for ``enough`` stops."""
    return kinds.select(F.explode(chosen).alias("conditions"), "stops", "arrests").groupBy("conditions").agg(
        *(F.sum(c).cast("decimal(18,0)").alias(c) for c in ("stops", "arrests"))).where(F.col("stops") >= enough)


def _frequent_patterns(kinds: DataFrame, percent: int) -> DataFrame:
    """Every choice of none to three conditions that at least ``percent`` of the stops meet.

    Longer choices are formed only from frequent shorter ones. At most 100 / percent
    values of a column are frequent, so there are few of these, whatever the data.
    """
    total = kinds.agg(F.coalesce(F.sum("stops"), F.lit(0))).first()[0]
    enough = F.lit(total * percent).cast("decimal(20,0)") / 100
    none = _counted(kinds, F.array(F.array().cast("array<string>")), enough)
    one = _counted(kinds, F.transform("all_of", lambda c: F.array(c)), enough)
    known = F.lit([r.conditions[0] for r in one.collect()]).cast("array<string>")
    kinds = kinds.withColumn("all_of", F.array_sort(F.array_intersect("all_of", known)))
    two = _counted(kinds, F.flatten(F.transform("all_of", lambda c: F.transform(
        F.filter("all_of", lambda d: d > c), lambda d: F.array(c, d)))), enough)
    # For each condition, the later ones that it is frequently met with.
    beside: dict[str, list[str]] = {}
    for pair in two.collect():
        beside.setdefault(pair.conditions[0], []).append(pair.conditions[1])
    partners = F.create_map(*(F.lit(x) for entry in beside.items() for x in entry)).cast("map<string,array<string>>")

    def both(c: Column) -> Column:
        return F.array_intersect("all_of", F.coalesce(partners[c], F.array().cast("array<string>")))

    three = _counted(kinds, F.flatten(F.transform("all_of", lambda c: F.flatten(F.transform(
        both(c), lambda d: F.transform(F.array_intersect(both(c), both(d)), lambda e: F.array(c, d, e)))))), enough)
    return none.union(one).union(two).union(three)


def arrest_patterns(ledger: DataFrame, percent: int = 1, lift: int = 2) -> DataFrame:
    """One to three conditions under which stops end in arrest at least ``lift`` times as often as overall.

    A pattern holds for at least ``percent`` of all stops, and each of its
    conditions raises the share of arrests. Stops are first counted by all their
    conditions, so the choices are made once per kind of stop, not per stop.
    """
    checkpoint_root(ledger.sparkSession)
    kinds = ledger.groupBy(_conditions().alias("all_of")).agg(
        F.count(F.lit(1)).alias("stops"), count_true("is_arrested").alias("arrests")).checkpoint()
    frequent = _frequent_patterns(kinds, percent)
    # Each is compared with those that have one condition less, and with the one that has none: all stops.
    wider = F.array_distinct(F.concat(
        F.array(F.array().cast("array<string>")),
        F.transform("conditions", lambda c: F.array_remove("conditions", c))))
    others = frequent.select(F.col("conditions").alias("wider"), F.col("stops").alias("of"), F.col("arrests").alias("with_arrest"))
    raised = (F.size("wider") == 0) | (F.col("arrests") * F.col("of") > F.col("with_arrest") * F.col("stops"))
    compared = frequent.where(F.size("conditions") > 0).withColumn("wider", F.explode(wider)).join(others, "wider").groupBy(
        "conditions", "stops", "arrests").agg(
        F.max("of").alias("all_stops"), F.max("with_arrest").alias("all_arrests"), F.bool_and(raised).alias("raised"))
    often = F.col("arrests") * F.col("all_stops") >= F.col("all_arrests") * F.col("stops") * lift
    return compared.where((F.col("all_arrests") > 0) & F.col("raised") & often).select(
        "conditions", F.col("stops").cast("long").alias("stops"), F.col("arrests").cast("long").alias("arrests"),
        ((F.col("arrests").cast("double") / F.col("stops").cast("double"))
         / (F.col("all_arrests").cast("double") / F.col("all_stops").cast("double"))).alias("lift"))
