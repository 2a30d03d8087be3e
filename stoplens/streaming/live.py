"""Live dashboard aggregates and request scoring over arriving data.

Aggregates keep their running state in the checkpoint folder, so a restart
resumes without counting a line twice; each micro-batch writes the updated
result as one committed batch folder, and the newest folder is the current
result. Lines are the deduplicated, accepted lines of ``intake``.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stoplens.functions import count_true, utc_day
from stoplens.operators.metrics import key_metrics
from stoplens.operators.prediction import score_requests
from stoplens.plans.scoring import SCORED_SCHEMA
from stoplens.sources import fs
from stoplens.sources.batches import compact, latest_batch, read_batches, read_compacted, write_batch_once
from stoplens.streaming.intake import accepted_lines, checked_lines

KEY_METRICS_SCHEMA = T.StructType(
    [T.StructField(c, T.LongType()) for c in ("total_stops", "total_arrests", "total_warnings", "total_drug_stops")]
)
DAY_COUNTRY_SCHEMA = T.StructType(
    [
        T.StructField("country_name", T.StringType()),
        T.StructField("stop_date", T.DateType()),
        T.StructField("stops", T.LongType()),
        T.StructField("arrests", T.LongType()),
        T.StructField("drug_stops", T.LongType()),
    ]
)
# Where running day counts are kept until their days close, and the last landing day seen for each.
RUNNING_DAYS = "running"
RUNNING_SCHEMA = T.StructType([*DAY_COUNTRY_SCHEMA.fields, T.StructField("landed", T.DateType())])
TOP_VEHICLES_SCHEMA = T.StructType(
    [T.StructField("vehicle_number", T.StringType()), T.StructField("stop_count", T.LongType())]
)


def _start(df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
           mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _snapshot_sink(spark: SparkSession, out_root: str,
                   shape: Callable[[DataFrame], DataFrame] = lambda d: d) -> Callable[[DataFrame, int], None]:
    def sink(batch: DataFrame, batch_id: int) -> None:
        # The finished rows move to one file; with coalesce() one task would also update the state of all partitions.
        write_batch_once(spark, shape(batch).repartition(1), out_root, batch_id)
    return sink


def start_key_metrics(spark: SparkSession, raw_lines: DataFrame, out_root: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Keep the four headline metrics current; one running global aggregate."""
    metrics = key_metrics(accepted_lines(raw_lines))
    return _start(metrics, _snapshot_sink(spark, out_root), checkpoint, "complete", available_now)


def current_key_metrics(spark: SparkSession, out_root: str) -> DataFrame:
    return latest_batch(spark, out_root, KEY_METRICS_SCHEMA)


def day_country_counts(lines: DataFrame) -> DataFrame:
    """Stops, arrests and drug stops per country and stop date."""
    return lines.groupBy("country_name", "stop_date").agg(
        F.count(F.lit(1)).alias("stops"),
        count_true("is_arrested").alias("arrests"),
        count_true("drugs_related_stop").alias("drug_stops"),
    )


def start_stops_by_day_country(spark: SparkSession, raw_lines: DataFrame, out_root: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Daily counts per country; a late line updates its own day, however late.

    The state holds one row per (country, day), which the calendar bounds.
    """
    counts = day_country_counts(accepted_lines(raw_lines))
    return _start(counts, _snapshot_sink(spark, out_root), checkpoint, "complete", available_now)


def current_stops_by_day_country(spark: SparkSession, out_root: str) -> DataFrame:
    return latest_batch(spark, out_root, DAY_COUNTRY_SCHEMA)


def start_top_drug_vehicles(spark: SparkSession, raw_lines: DataFrame, out_root: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Running drug-stop counts per plate, kept in the distributed state store.

    Each trigger writes only the plates whose count changed (update mode), so
    its output is bounded by the new lines, not by the number of plates;
    ``current_top_drug_vehicles`` ranks the latest counts.
    """
    counts = (
        accepted_lines(raw_lines)
        .where(F.col("drugs_related_stop"))
        .groupBy("vehicle_number")
        .agg(F.count(F.lit(1)).alias("stop_count"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(spark, batch, out_root, batch_id)

    return _start(counts, sink, checkpoint, "update", available_now)


def _latest_counts(updates: DataFrame) -> DataFrame:
    # A plate's count only grows, so its latest count is the largest written.
    return updates.groupBy("vehicle_number").agg(F.max("stop_count").alias("stop_count"))


def current_top_drug_vehicles(spark: SparkSession, out_root: str, k: int = 10) -> DataFrame:
    """The k plates with the most drug-related stops so far: a top-k over
    one row per plate, from the newest snapshot and the updates after it."""
    latest = _latest_counts(read_compacted(spark, out_root, TOP_VEHICLES_SCHEMA))
    return latest.orderBy(F.desc("stop_count"), F.col("vehicle_number").asc_nulls_first()).limit(k)


def compact_top_drug_vehicles(spark: SparkSession, out_root: str) -> str | None:
    """Fold the update folders written so far into one snapshot of counts,
    so that readers stop reading every past update. Safe to run while the
    stream is writing: later updates stay in their own folders."""
    return compact(spark, out_root, TOP_VEHICLES_SCHEMA, _latest_counts)


def start_request_scoring(spark: SparkSession, requests: DataFrame, ledger: DataFrame, form_choices: DataFrame,
                          out_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Score each arriving request against the ledger as it stands.

    The ledger's match statistics are the same for every batch; each batch
    of requests is validated, predicted and summarised, then written once.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(spark, score_requests(batch, ledger, form_choices), out_root, batch_id)

    return _start(requests, sink, checkpoint, "append", available_now)


def scored_requests(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, out_root, SCORED_SCHEMA)


# Days after which a day is closed.
LATE_ALLOWANCE_DAYS = 7


def _newest_landing(days: DataFrame) -> datetime.date | None:
    """The last day on which a file landed, of those counted in ``days``."""
    return days.agg(F.max("landed")).first()[0]


def _closed(newest: datetime.date | None, allowance_days: int) -> Column:
    """Whether the file that landed last closes the row's day."""
    late = F.datediff(F.lit(newest).cast("date"), "stop_date") > allowance_days
    return F.coalesce(late, F.lit(False))


def start_closed_day_counts(spark: SparkSession, raw_lines: DataFrame, out_root: str, checkpoint: str,
                            allowance_days: int = LATE_ALLOWANCE_DAYS,
                            available_now: bool = True) -> StreamingQuery:
    """Daily counts per country, written once, when the day is closed.

    A day closes when a file lands more than ``allowance_days`` after it. Lines
    that land later than that, or are read after their day was closed, are
    dropped and counted, as are those without a date. Only landing times close days, so a stop dated in the future by
    mistake closes nothing. The state holds one row per (country, day).
    """
    running_root = fs.join(out_root, RUNNING_DAYS)
    landed = utc_day("file_time")
    fits = F.col("reject_column").isNull()
    on_time = fits & (F.datediff(landed, "stop_date") <= allowance_days)
    counts = (
        checked_lines(raw_lines)
        .groupBy(F.when(on_time, F.col("country_name")).alias("country_name"),
                 F.when(on_time, F.col("stop_date")).alias("stop_date"))
        .agg(
            count_true(fits).alias("stops"),
            count_true(fits & F.col("is_arrested")).alias("arrests"),
            count_true(fits & F.col("drugs_related_stop")).alias("drug_stops"),
            F.max(landed).alias("landed"),
        )
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            before, now = _newest_landing(latest_batch(spark, running_root, RUNNING_SCHEMA)), _newest_landing(batch)
            closing = _closed(now, allowance_days) & ~_closed(before, allowance_days)
            write_batch_once(spark, batch.where(closing).select(*DAY_COUNTRY_SCHEMA.names), out_root, batch_id)
            # Last: until then, a replayed batch still finds the landing day of the one before it.
            write_batch_once(spark, batch, running_root, batch_id)
        finally:
            batch.unpersist()

    return _start(counts, sink, checkpoint, "complete", available_now)


def closed_day_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The days closed so far, per country."""
    return read_batches(spark, out_root, DAY_COUNTRY_SCHEMA)


def closed_day_totals(spark: SparkSession, out_root: str) -> DataFrame:
    """The days closed so far, over all countries."""
    return closed_day_counts(spark, out_root).groupBy("stop_date").agg(
        *(F.sum(c).alias(c) for c in ("stops", "arrests", "drug_stops")))


def late_line_count(spark: SparkSession, out_root: str, allowance_days: int = LATE_ALLOWANCE_DAYS) -> int:
    """Lines dropped so far because their day was closed or they have no date.

    These are the lines of closed days, less those counted when the days were closed.
    """
    days = latest_batch(spark, fs.join(out_root, RUNNING_DAYS), RUNNING_SCHEMA)
    over = F.col("stop_date").isNull() | _closed(_newest_landing(days), allowance_days)
    lines, kept = (d.agg(F.coalesce(F.sum("stops"), F.lit(0))).first()[0]
                   for d in (days.where(over), closed_day_counts(spark, out_root)))
    return lines - kept
