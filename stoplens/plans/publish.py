"""The insights page: all twenty reports computed and stored in one run.

The ledger is scanned four times, not twenty: each scan counts the combinations
of the few columns that a group of reports needs, and the reports read these counts.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stoplens.operators.reports import INSIGHT_REPORTS, summarise
from stoplens.session import checkpoint_root
from stoplens.sources import fs
from stoplens.sources.tables import VersionedTable, write_result

log = logging.getLogger(__name__)

MANIFEST_SCHEMA = T.StructType(
    [T.StructField("report_name", T.StringType(), False), T.StructField("row_count", T.LongType(), False)]
)


# Columns that reports on drivers, times, durations and vehicles need, and the reports on the last three.
_DRIVERS = ["country_name", "violation", "driver_age", "driver_gender", "driver_race", "search_conducted", "is_arrested", "drugs_related_stop"]
_TIMES = ["country_name", "stop_date", "stop_time", "is_arrested"]
_DURATIONS = ["violation", "stop_duration"]
_VEHICLES = ["vehicle_number", "search_conducted", "drugs_related_stop"]
_OTHERS = {
    **dict.fromkeys(["stops_by_time_of_day", "night_vs_day_arrests", "yearly_country_trend", "stops_by_year_month_hour"], "times"),
    **dict.fromkeys(["avg_duration_by_violation"], "durations"),
    **dict.fromkeys(["top_drug_vehicles", "top_searched_vehicles"], "vehicles"),
}


def report_summaries(ledger: DataFrame) -> dict[str, DataFrame]:
    """The ledger counted by the columns of each group of reports."""
    hours = ledger.withColumns({"stop_date": F.trunc("stop_date", "month"), "stop_time": F.substring("stop_time", 1, 2)})
    listed = ledger.where(F.col("search_conducted") | F.col("drugs_related_stop"))
    return {
        "drivers": summarise(ledger, *_DRIVERS),
        "times": summarise(hours, *_TIMES),
        "durations": summarise(ledger, *_DURATIONS),
        "vehicles": summarise(listed, *_VEHICLES),
    }


def publish_insight_reports(spark: SparkSession, ledger: VersionedTable | DataFrame, out_root: str,
                            parallel_jobs: int = 4) -> DataFrame:
    """Write each report to ``<out_root>/<report>`` and return a manifest.

    All reports read one committed ledger version (a fixed snapshot), each
    report is written as a new version of its own result table in its sorted
    row order (reports are aggregates, so one file each), and the manifest
    gives each report's row count as read back from what was written. Up to
    ``parallel_jobs`` reports run as concurrent Spark jobs, so the cluster
    stays busy while small reports finish their last stages.
    """
    snapshot = ledger.read() if isinstance(ledger, VersionedTable) else ledger
    checkpoint_root(spark)

    def publish(item: tuple[str, object]) -> tuple[str, int]:
        name, report = item
        folder = write_result(spark, report(counted[_OTHERS.get(name, "drivers")]), fs.join(out_root, name), keep_order=True)
        rows = spark.read.parquet(folder).count()
        log.info("published %s: %d rows", name, rows)
        return name, rows

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        summaries = report_summaries(snapshot)
        counted = dict(zip(summaries, pool.map(lambda df: df.checkpoint(), summaries.values()), strict=True))
        manifest = list(pool.map(publish, INSIGHT_REPORTS.items()))
    return spark.createDataFrame(manifest, MANIFEST_SCHEMA)
