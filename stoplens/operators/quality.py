"""Data-quality checks on the ledger and the raw log.

Spelling variants, stops loaded twice, and how late lines reach the intake
folder. Grouping is always done with partial (map-side) aggregation first, so
a value or copy set that holds a large share of all rows costs one row per
task in the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stoplens.functions import count_true, fold_text, utc_day
from stoplens.operators.cleaning import clean_stop_lines
from stoplens.schema import DATA_COLUMNS, LEDGER_COLUMNS
from stoplens.session import checkpoint_root

# Category columns whose spelling variants split report groups.
CATEGORY_COLUMNS = [
    "country_name",
    "driver_gender",
    "driver_race",
    "violation",
    "stop_outcome",
    "stop_duration",
]


def _value_counts(ledger: DataFrame, columns: list[str]) -> DataFrame:
    """Stops per column and exact text, with the text's folded form; one scan for all columns."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return (
        ledger.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, variant)")
        .where(F.col("variant").isNotNull())
        .groupBy("column_name", "variant")
        .agg(F.count(F.lit(1)).alias("stops"))
        .withColumn("folded_value", fold_text("variant"))
    )


def spelling_variants(ledger: DataFrame) -> DataFrame:
    """Exact values that differ only in case or outer white space.

    Values are first counted per (column, exact text); only that aggregate,
    one row per distinct value, is grouped again by the folded form.
    """
    same_fold = Window.partitionBy("column_name", "folded_value")
    return (
        _value_counts(ledger, CATEGORY_COLUMNS)
        .withColumn("_spellings", F.count(F.lit(1)).over(same_fold))
        .where(F.col("_spellings") >= 2)
        .select("column_name", "folded_value", "variant", "stops")
        .orderBy("column_name", "folded_value", "variant")
    )


def unify_spellings(ledger: DataFrame) -> DataFrame:
    """The ledger with one spelling for values that differ only in case or outer white space.

    The most frequent exact text wins, on a tie the lowest. One scan counts the
    values of all columns; the few to be replaced are stored and joined back in
    a second one.
    """
    columns = [*CATEGORY_COLUMNS, "vehicle_number"]
    alike = Window.partitionBy("column_name", "folded_value").orderBy(F.desc("stops"), "variant")
    checkpoint_root(ledger.sparkSession)
    changes = (
        _value_counts(ledger, columns)
        .select("column_name", F.col("variant").alias("_old"), F.first("variant").over(alike).alias("_new"))
        .where("_old <> _new")
        .checkpoint()
    )
    unified = ledger
    for name in columns:
        own = changes.where(F.col("column_name") == name).select("_old", "_new")
        unified = unified.join(own, F.col(name) == F.col("_old"), "left").withColumn(
            name, F.coalesce("_new", name)).drop("_old", "_new")
    return unified.select(*LEDGER_COLUMNS)


def _possible_copies(ledger: DataFrame) -> DataFrame:
    """The rows whose hash over the 14 data columns, ``_hash``, another row has too."""
    hashed = ledger.withColumn("_hash", F.xxhash64(*DATA_COLUMNS))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    return hashed.join(repeated, "_hash", "left_semi")


def duplicate_stops(ledger: DataFrame) -> DataFrame:
    """Sets of ledger rows equal in all 14 data columns (nulls equal).

    Rows are matched by a hash first; the full columns are compared only among
    those that share one. ``ids`` holds every id of a set: where sets can be
    very large, take ``copies_of_stops``.
    """
    return (
        _possible_copies(ledger)
        .groupBy(*DATA_COLUMNS)
        .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("copies") >= 2)
        .select("first_id", "copies", "ids")
        .orderBy("first_id")
    )


def copies_of_stops(ledger: DataFrame) -> DataFrame:
    """A row (first_id, id) for each ledger row that repeats the stop with the smaller id first_id."""
    alike = _possible_copies(ledger)
    firsts = alike.groupBy("_hash", *DATA_COLUMNS).agg(F.min("id").alias("first_id"))
    same_stop = reduce(lambda a, b: a & b, [alike[c].eqNullSafe(firsts[c]) for c in DATA_COLUMNS], alike["_hash"] == firsts["_hash"])
    return alike.join(firsts, same_stop & (F.col("id") > F.col("first_id"))).select("first_id", "id")


def dedupe_ledger_rows(ledger: DataFrame) -> DataFrame:
    """The ledger keeping only the first load (smallest id) of each stop.

    One aggregate on the 14 data columns: a set of copies collapses to its key
    plus the smallest id, which is exactly the row kept.
    """
    kept = ledger.groupBy(*DATA_COLUMNS).agg(F.min("id").alias("id"))
    return kept.select(*LEDGER_COLUMNS)


def arrival_lag_by_country(raw: DataFrame, late_days: int = 14) -> DataFrame:
    """Days between a stop and its file landing, per cleaned country.

    The landing day is the UTC calendar date of ``file_time``.
    """
    lines = clean_stop_lines(raw, keep=("file_time",)).where(F.col("stop_date").isNotNull())
    lagged = lines.select("country_name", F.datediff(utc_day("file_time"), "stop_date").alias("lag_days"))
    return (
        lagged.groupBy("country_name")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            count_true(F.col("lag_days") > late_days).alias("late_lines"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
            F.avg("lag_days").alias("mean_lag_days"),
        )
        .orderBy(F.col("country_name").asc_nulls_first())
    )
