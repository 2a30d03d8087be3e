"""Per-vehicle views of the ledger: a profile row, stop-to-stop intervals and repeated violations."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stoplens.functions import count_true, fold_text
from stoplens.session import checkpoint_root


def vehicle_stop_profile(ledger: DataFrame) -> DataFrame:
    """One row per exact vehicle text: stops, flags, date span, countries.

    The distinct-country count is planned by Spark as a two-level aggregate
    (vehicle and country first), so a very frequent plate such as
    'UNREGISTERED' is pre-aggregated before any shuffle.
    """
    return (
        ledger.where(F.col("vehicle_number").isNotNull())
        .groupBy("vehicle_number")
        .agg(
            F.count(F.lit(1)).alias("stops"),
            count_true("search_conducted").alias("searches"),
            count_true("drugs_related_stop").alias("drug_stops"),
            count_true("is_arrested").alias("arrests"),
            F.min("stop_date").alias("first_stop_date"),
            F.max("stop_date").alias("last_stop_date"),
            F.countDistinct("country_name").alias("countries"),
        )
        .orderBy("vehicle_number")
    )


def vehicle_stop_intervals(ledger: DataFrame, partitions: int | None = None) -> DataFrame:
    """For each dated stop of a vehicle: its index and days since the last one.

    A window partitioned by vehicle would put every stop of a frequent plate
    in one task. Instead the stops are range-partitioned on (vehicle, date,
    time, id), so a frequent plate spans several partitions, and windows run
    per (partition, vehicle). A small carry table, one row per partition at
    most, supplies each partition's first plate with the number of its stops
    in earlier partitions and the date of its last one there. The
    range-partitioned stops are checkpointed to the shared checkpoint folder
    so that both uses see the same partitions.
    """
    spark = ledger.sparkSession
    order = [
        F.col("vehicle_number").asc(),
        F.col("stop_date").asc(),
        F.col("stop_time").asc_nulls_first(),
        F.col("id").asc(),
    ]
    stops = ledger.where(
        F.col("vehicle_number").isNotNull() & F.col("stop_date").isNotNull()
    ).select("id", "vehicle_number", "stop_date", "stop_time")
    # Windows and carry table must agree on each row's partition, so the
    # range-partitioned rows are checkpointed once and read by both.
    checkpoint_root(spark)
    spread = stops.repartitionByRange(partitions, *order) if partitions else stops.repartitionByRange(*order)
    ranged = (
        spread.withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    within = Window.partitionBy("_part", "vehicle_number").orderBy(*order[1:])
    local = ranged.select(
        "id",
        "vehicle_number",
        "stop_date",
        "_part",
        F.row_number().over(within).alias("_k"),
        F.lag("stop_date").over(within).alias("_prev"),
    )

    # Runs of one vehicle in one partition.
    runs = ranged.groupBy("_part", "vehicle_number").agg(
        F.count(F.lit(1)).alias("_n"),
        F.max("stop_date").alias("_last"),
    )
    earlier = (
        Window.partitionBy("vehicle_number")
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = (
        runs.select(
            "_part",
            "vehicle_number",
            F.sum("_n").over(earlier).alias("_before"),
            F.max("_last").over(earlier).alias("_prev_last"),
        )
        # Only a partition's first vehicle can continue from earlier
        # partitions, so at most one row per partition remains.
        .where(F.col("_before").isNotNull())
    )
    joined = local.join(F.broadcast(carry), ["_part", "vehicle_number"], "left")
    return joined.select(
        "id",
        "vehicle_number",
        "stop_date",
        (F.coalesce("_before", F.lit(0)) + F.col("_k")).cast("long").alias("stop_index"),
        F.datediff("stop_date", F.coalesce("_prev", "_prev_last")).alias("days_since_previous"),
    )


def repeat_stops_by_outcome(ledger: DataFrame, days: int = 365, last_day: datetime.date | None = None) -> DataFrame:
    """How often a vehicle is stopped again for the same violation within ``days``, by the earlier stop's outcome.

    Only stops at least ``days`` before ``last_day`` (by default the latest
    stop's) count, as later ones can't have been followed for so long. Plates
    that differ only in case or outer white space are one vehicle. Stops of one
    day don't repeat each other, so neither does a stop that was loaded twice.
    """
    end = F.lit(last_day) if last_day else ledger.agg(F.max("stop_date")).scalar()
    vehicle = fold_text("vehicle_number")
    # One row per vehicle, violation, day and outcome: a plate that is stopped all the time stays small.
    counts = (
        ledger.where(F.col("violation").isNotNull() & ~vehicle.isin("", "unregistered") & (F.col("stop_date") <= end))
        .groupBy(vehicle.alias("_vehicle"), "violation", F.unix_date("stop_date").alias("_day"), "stop_outcome")
        .agg(F.count(F.lit(1)).alias("_stops"))
    )
    after = Window.partitionBy("_vehicle", "violation").orderBy("_day").rangeBetween(1, days)
    return (
        counts.withColumn("_again", F.max("_day").over(after).isNotNull())
        .where(F.col("_day") <= F.unix_date(end) - days)
        .groupBy("violation", "stop_outcome")
        .agg(F.sum("_stops").alias("stops"), F.sum(F.when(F.col("_again"), F.col("_stops")).otherwise(0)).alias("repeated"))
        .withColumn("repeat_share", F.col("repeated") / F.col("stops"))
        .orderBy("violation", F.col("stop_outcome").asc_nulls_first())
    )
