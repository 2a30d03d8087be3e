"""Monthly stops per country: a forecast for the coming year, tested on the last one.

A country's stops per day follow a straight line through its last three years;
each calendar month may lie above or below it by its own factor, which is drawn
towards 1 where few stops support it. Three forecasts compete: the count a year
earlier, the line, and the line with monthly factors. Each country gets the one
that would have been best for the year before.

Stops are counted once per country and month; all else works on these counts.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stoplens.session import checkpoint_root

YEAR = 12
HISTORY = 36
# How many stops outweigh the assumption that a month is like all others.
PRIOR_STOPS = 200
CANDIDATES = ["year_earlier", "trend", "seasonal"]


def monthly_counts(ledger: DataFrame) -> DataFrame:
    """Stops per exact country text and calendar month, undated ones left out."""
    return (
        ledger.where(F.col("stop_date").isNotNull())
        .groupBy("country_name", F.trunc("stop_date", "month").alias("stop_month"))
        .agg(F.count(F.lit(1)).alias("stops"))
    )


def year_forecasts(counts: DataFrame, start: datetime.date) -> DataFrame:
    """What each candidate expects for the twelve months from ``start`` on, from earlier counts only.

    A country without earlier stops is expected to have none.
    """
    first = F.lit(start)
    known = counts.where(F.col("stop_month") < first)
    begun = F.coalesce(known.agg(F.min("stop_month")).scalar(), first)
    months = F.sequence(F.greatest(F.add_months(first, -HISTORY), begun), F.add_months(first, YEAR - 1), F.expr("interval 1 month"))
    empty = counts.select("country_name").distinct().select("country_name", F.explode(months).alias("stop_month"), F.lit(0).cast("long").alias("stops"))
    series = (
        empty.union(known.where(F.col("stop_month") >= F.add_months(first, -HISTORY)))
        .groupBy("country_name", "stop_month").agg(F.sum("stops").alias("stops"))
        .withColumn("stops", F.when(F.col("stop_month") < first, F.col("stops")))
        .withColumn("days", F.day(F.last_day("stop_month")))
        .withColumn("at", F.months_between("stop_month", first))
    )
    country, rate = Window.partitionBy("country_name"), F.col("stops") / F.col("days")
    line = F.regr_intercept(rate, "at").over(country) + F.regr_slope(rate, "at").over(country) * F.col("at")
    series = series.withColumn("trend", F.greatest(F.lit(0.0), F.coalesce(line, F.avg(rate).over(country), F.lit(0.0))) * F.col("days"))
    same_month = Window.partitionBy("country_name", F.month("stop_month"))
    expected = F.sum(F.when(F.col("stops").isNotNull(), F.col("trend"))).over(same_month)
    factor = (F.coalesce(F.sum("stops").over(same_month), F.lit(0)) + PRIOR_STOPS) / (F.coalesce(expected, F.lit(0.0)) + PRIOR_STOPS)
    earlier = F.lag("stops", YEAR).over(country.orderBy("stop_month"))
    return series.select(
        "country_name", "stop_month", F.col("stop_month").alias("_month"),
        F.coalesce(earlier.cast("double"), F.col("trend")).alias("year_earlier"), "trend", (F.col("trend") * factor).alias("seasonal"),
    ).where(F.col("_month") >= first).drop("_month")


def chosen_forecasts(counts: DataFrame, start: datetime.date) -> DataFrame:
    """The twelve months from ``start`` on by each country's best candidate for the year before: forecast_stops, year_earlier."""
    before = start.replace(year=start.year - 1)
    real = counts.where((F.col("stop_month") >= F.lit(before)) & (F.col("stop_month") < F.lit(start)))
    missed = year_forecasts(counts, before).unionByName(real, allowMissingColumns=True).groupBy("country_name", "stop_month").agg(
        *[F.abs(F.max(c) - F.coalesce(F.max("stops"), F.lit(0))).alias(c) for c in CANDIDATES])
    errors = F.array(*[F.sum(c) for c in CANDIDATES])
    best = missed.groupBy(F.col("country_name").alias("_country")).agg(errors.alias("_missed")).select(
        "_country", F.array_position("_missed", F.array_min("_missed")).cast("int").alias("_best"))
    return year_forecasts(counts, start).join(best, F.col("country_name").eqNullSafe(F.col("_country"))).select(
        "country_name", "stop_month", F.element_at(F.array(*CANDIDATES), F.col("_best")).alias("forecast_stops"), "year_earlier")


def monthly_stop_forecast(ledger: DataFrame) -> tuple[DataFrame, dict[str, float]]:
    """Forecast stops per country for the last twelve months and the twelve after them.

    Returns the rows (country_name, stop_month, actual_stops, forecast_stops) and
    by how many stops the forecasts of the last twelve months were off, next to
    those that repeat the year before: ``forecast`` and ``year_earlier``. These
    months are forecast from earlier stops only; their ``actual_stops`` are 0 if
    there were none, and null for the months to come. Without dated stops there
    are no rows.
    """
    checkpoint_root(ledger.sparkSession)
    counts = monthly_counts(ledger).checkpoint()
    last = counts.agg(F.max("stop_month")).first()[0] or datetime.date(1970, 1, 1)
    coming = (last + datetime.timedelta(days=31)).replace(day=1)
    tested = coming.replace(year=coming.year - 1)

    real = counts.where(F.col("stop_month") >= F.lit(tested))
    merged = (
        chosen_forecasts(counts, tested).union(chosen_forecasts(counts, coming)).unionByName(real, allowMissingColumns=True)
        .groupBy("country_name", "stop_month")
        .agg(F.max("stops").alias("actual_stops"), F.max("forecast_stops").alias("forecast_stops"), F.max("year_earlier").alias("year_earlier"))
        .withColumn("actual_stops", F.when(F.col("stop_month") < F.lit(coming), F.coalesce("actual_stops", F.lit(0))))
        .checkpoint()
    )
    off = lambda c: F.coalesce(F.sum(F.abs(F.col(c) - F.col("actual_stops"))), F.lit(0.0))
    errors = merged.agg(off("forecast_stops").alias("forecast"), off("year_earlier").alias("year_earlier")).first().asDict()
    rows = merged.drop("year_earlier").orderBy(F.col("country_name").asc_nulls_first(), "stop_month")
    return rows, errors
