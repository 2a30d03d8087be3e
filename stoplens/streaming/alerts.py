"""Live alerts: a vehicle in a drug-related stop was already in another one within the past year.

Each micro-batch adds its drug-related stops to those kept in ``out_root`` and
compares the vehicles it names with their earlier stops. Files may arrive in
any order: a stop that comes in late also raises the alerts of later-dated stops
that were waiting for it. Both outputs are written once per batch, so a restart
neither loses nor repeats an alert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stoplens.functions import fold_text
from stoplens.operators.cleaning import loadable_lines
from stoplens.sources import fs
from stoplens.sources.batches import read_batches, write_batch_once
from stoplens.sources.raw import lines_once

ALERT_DAYS = 365
LINE = ["source_file", "line_no"]
STOP_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("vehicle_number", T.StringType()),
        T.StructField("stop_date", T.DateType()),
        T.StructField("vehicle", T.StringType()),
    ]
)
ALERT_SCHEMA = T.StructType([*STOP_SCHEMA.fields[:-1], T.StructField("earlier_date", T.DateType())])


def drug_stops(raw: DataFrame) -> DataFrame:
    """Each drug-related line once that has a date and a vehicle, with the plate's folded form as ``vehicle``."""
    lines = loadable_lines(raw, keep=tuple(LINE)).withColumn("vehicle", fold_text("vehicle_number"))
    return lines_once(lines.where(
        F.col("drugs_related_stop") & F.col("stop_date").isNotNull() & ~F.col("vehicle").isin("", "unregistered")
    ).select(*STOP_SCHEMA.names))


def repeated_stops(stops: DataFrame, days: int = ALERT_DAYS) -> DataFrame:
    """The stops whose vehicle had another one on an earlier date, at most ``days`` before.

    Only a vehicle's different dates are put in order, and these are few
    however often it is stopped.
    """
    earlier = F.lag("stop_date").over(Window.partitionBy("vehicle").orderBy("stop_date"))
    dates = stops.select("vehicle", "stop_date").distinct().withColumn("earlier_date", earlier)
    close = dates.where(F.datediff("stop_date", "earlier_date") <= days)
    return stops.join(close, ["vehicle", "stop_date"]).select(*ALERT_SCHEMA.names)


def start_repeat_drug_alerts(spark: SparkSession, raw_lines: DataFrame, out_root: str, checkpoint: str,
                             days: int = ALERT_DAYS, available_now: bool = True) -> StreamingQuery:
    """Start the alerts over a raw-line stream (``intake.raw_stream``)."""
    stop_root, alert_root = fs.join(out_root, "stops"), fs.join(out_root, "alerts")

    def sink(batch: DataFrame, batch_id: int) -> None:
        known = read_batches(spark, stop_root, STOP_SCHEMA)
        fresh = drug_stops(batch).join(known, LINE, "left_anti").select(*STOP_SCHEMA.names).persist()
        try:
            before = known.join(fresh.select("vehicle").distinct(), "vehicle", "left_semi").select(*STOP_SCHEMA.names)
            alerts = repeated_stops(before.union(fresh), days)
            write_batch_once(spark, alerts.join(repeat_drug_alerts(spark, out_root), LINE, "left_anti"), alert_root, batch_id)
            # Last: a replayed batch without alerts must not find its own stops among the known ones.
            write_batch_once(spark, fresh, stop_root, batch_id)
        finally:
            fresh.unpersist()

    writer = raw_lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def repeat_drug_alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """Every alert raised so far: the stop's line, vehicle and date, and the date of the stop before."""
    return read_batches(spark, fs.join(out_root, "alerts"), ALERT_SCHEMA)
