"""How many stops a checkpoint has in hand at once, for planning its staff."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stoplens.operators.cleaning import loadable_lines
from stoplens.schema import DATA_COLUMNS

LONGEST_STOP_MINUTES = 1440


def _stops_in_progress(raw: DataFrame) -> DataFrame:
    """Each stop once, with the seconds at which it begins and ends: checkpoint, begins, ends.

    It lasts as long as the largest number in its duration says.
    """
    lines = loadable_lines(raw, keep=("source_file",))
    numbers = F.transform(F.regexp_extract_all("stop_duration", F.lit("([0-9]+)")), lambda n: n.cast("decimal(20,0)"))
    clock = F.split("stop_time", ":")
    begins = F.unix_date("stop_date").cast("long") * 86400 + clock[0].cast("int") * 3600 + clock[1].cast("int") * 60 + clock[2].cast("int")
    return (
        lines.where("stop_date IS NOT NULL AND stop_time IS NOT NULL")
        .select(F.substring_index("source_file", "/", 3).alias("checkpoint"), *DATA_COLUMNS)
        .distinct()
        .select("checkpoint", begins.alias("begins"), F.array_max(numbers).alias("minutes"))
        .where(F.col("minutes").between(1, LONGEST_STOP_MINUTES))
        .select("checkpoint", "begins", (F.col("begins") + F.col("minutes").cast("long") * 60).alias("ends"))
    )


def checkpoint_peak_load(raw: DataFrame) -> DataFrame:
    """The most stops in progress at any moment, per checkpoint, weekday (1 is Monday) and hour.

    Stops are cut at full hours, so each hour of a checkpoint is counted by
    itself and has at most 3,600 moments at which the number changes, however
    busy the checkpoint is.
    """
    hours = F.sequence(F.floor(F.col("begins") / 3600), F.floor((F.col("ends") - 1) / 3600))
    parts = _stops_in_progress(raw).select("*", F.explode(hours).alias("hour_no"))
    begin = F.struct(F.greatest("begins", F.col("hour_no") * 3600).alias("moment"), F.lit(1).alias("change"))
    end = F.struct(F.col("ends").alias("moment"), F.lit(-1).alias("change"))
    changes = (
        parts.select("checkpoint", "hour_no", F.inline(
            F.when(F.col("ends") < (F.col("hour_no") + 1) * 3600, F.array(begin, end)).otherwise(F.array(begin))))
        .groupBy("checkpoint", "hour_no", "moment").agg(F.sum("change").alias("change"))
    )
    so_far = Window.partitionBy("checkpoint", "hour_no").orderBy("moment")
    day = F.date_from_unix_date(F.floor(F.col("hour_no") / 24).cast("int"))
    return (
        changes.withColumn("stops", F.sum("change").over(so_far))
        .groupBy("checkpoint", (F.weekday(day) + 1).alias("weekday"), F.pmod("hour_no", F.lit(24)).cast("int").alias("hour"))
        .agg(F.max("stops").alias("peak_stops"))
    )
