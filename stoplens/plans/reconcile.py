"""Check that the ledger holds every delivered stop exactly once.

Stops have no key of their own that both sides know, so they are matched by all
14 data columns, with as many copies as each side has. The ledger itself is only
read; what is missing from it and what it has too often go to two tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stoplens.operators.cleaning import loadable_lines
from stoplens.operators.sequence import numbered_in_order
from stoplens.schema import DATA_COLUMNS, LEDGER_COLUMNS, LEDGER_SCHEMA
from stoplens.sources import fs
from stoplens.sources.raw import lines_once
from stoplens.sources.tables import read_result, write_result

COPIES_AT_ONCE = 100_000
# Slots of 64 bits each that tell which hashes may be wanted; all tasks get them, so their number is fixed.
SLOTS = 1 << 18
# Of all stops, the part in which those with very many copies are looked for.
SHARE = 0.01
_SEPARATOR, _ESCAPE = "\x1f", "\x1e"
_NULL = _ESCAPE + "n"


def _with_wanted(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``_wanted``: true for every row whose ``_hash`` is in ``wanted``, and for a few others.

    If very many hashes are wanted it is true for most rows, so it only saves moving rows and decides nothing.
    """
    slot, bit = F.expr(f"pmod(_hash, {SLOTS}L)"), F.expr(f"cast(pmod(_hash div {SLOTS}L, 64L) as int)")
    bits = wanted.select(slot.alias("_slot"), bit.alias("_bit")).groupBy("_slot").agg(
        F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_bits"))
    return rows.withColumn("_slot", slot).join(F.broadcast(bits), "_slot", "left").withColumn(
        "_wanted", F.coalesce(F.getbit("_bits", bit) == 1, F.lit(False))).drop("_slot", "_bits")


def delivered_stops(raw: DataFrame) -> DataFrame:
    """The stops that a load of the whole raw log adds: one per file and line, without rejected lines.

    Only lines that may have copies are brought together; most have none.
    """
    lines = raw.withColumn("_hash", F.xxhash64("source_file", "line_no"))
    copied = lines.groupBy("_hash").agg(F.count(F.lit(1)).alias("_lines")).where("_lines > 1")
    marked = _with_wanted(lines, copied)
    return loadable_lines(lines_once(marked.where("_wanted")).union(marked.where("not _wanted")))


def _packed() -> Column:
    """All data columns as one text, different for different stops: far less to shuffle than 14 columns."""
    texts = [F.replace(F.replace(F.col(c).cast("string"), F.lit(_ESCAPE), F.lit(_ESCAPE + "0")), F.lit(_SEPARATOR), F.lit(_ESCAPE + "1"))
             for c in DATA_COLUMNS]
    return F.concat_ws(_SEPARATOR, *(F.coalesce(text, F.lit(_NULL)) for text in texts))


def _unpacked(packed: str) -> list[Column]:
    """The data columns again, from the text that ``_packed`` made of them."""
    columns = []
    for k, name in enumerate(DATA_COLUMNS, 1):
        text = F.nullif(F.split_part(packed, F.lit(_SEPARATOR), F.lit(k)), F.lit(_NULL))
        text = F.replace(F.replace(text, F.lit(_ESCAPE + "1"), F.lit(_SEPARATOR)), F.lit(_ESCAPE + "0"), F.lit(_ESCAPE))
        columns.append(text.cast(LEDGER_SCHEMA[name].dataType).alias(name))
    return columns


def _frequent(stops: DataFrame) -> list[int]:
    """Hashes of the few stops with more than about COPIES_AT_ONCE copies."""
    counts = stops.sample(SHARE, 0).groupBy(F.xxhash64("_stop").alias("_hash")).agg(F.count(F.lit(1)).alias("_copies"))
    return [row["_hash"] for row in counts.where(F.col("_copies") > COPIES_AT_ONCE * SHARE).collect()]


def _unequal(log: DataFrame, ledger: DataFrame) -> DataFrame:
    """The different stops that one side has more often, with their number on each, their smallest ledger
    id and a number of their own, ``stop``.

    Only frequent stops are counted before they are brought together. For the others,
    nearly all different, that would fill the tasks' memory and save nothing.
    """
    both = log.select(_packed().alias("_stop"), F.lit(None).cast("long").alias("id")).union(ledger.select(_packed(), "id"))
    frequent = F.xxhash64("_stop").isin(_frequent(both))
    in_ledger = F.count("id")
    counts = reduce(DataFrame.union, [
        rows.groupBy("_stop").agg((F.count(F.lit(1)) - in_ledger).alias("in_log"), in_ledger.alias("in_ledger"), F.min("id").alias("id"))
        for rows in (both.where(~frequent).repartition("_stop"), both.where(frequent))])
    return counts.where("in_log <> in_ledger").select(
        "id", *_unpacked("_stop"), "in_log", "in_ledger", F.monotonically_increasing_id().alias("stop"))


def _missing(counts: DataFrame) -> DataFrame:
    """A row for each stop that the ledger lacks; many copies of one are written by many tasks."""
    lacking = counts.withColumn("lacks", F.col("in_log") - F.col("in_ledger")).where("lacks > 0")
    first = F.explode(F.sequence(F.lit(1).cast("long"), F.col("lacks"), F.lit(COPIES_AT_ONCE).cast("long")))
    parts = lacking.withColumn("first", first).repartition("stop", "first")
    last = F.least(F.col("lacks"), F.col("first") + COPIES_AT_ONCE - 1)
    return parts.select(*DATA_COLUMNS, F.explode(F.sequence("first", last)).alias("_copy")).drop("_copy")


def _write_extra(ledger: DataFrame, counts: DataFrame, root: str) -> None:
    """Of each stop that the ledger has too often, write the rows with the largest ids."""
    single = counts.where("in_log = 0 and in_ledger = 1").select(*LEDGER_COLUMNS)
    doubled = counts.where("in_ledger > in_log and in_ledger > 1").drop("id").withColumn("_hash", F.xxhash64(*DATA_COLUMNS))
    hashed = _with_wanted(ledger.select(*LEDGER_COLUMNS, F.xxhash64(*DATA_COLUMNS).alias("_hash")), doubled).where("_wanted")
    alike = reduce(lambda a, b: a & b, [hashed[c].eqNullSafe(doubled[c]) for c in DATA_COLUMNS], hashed["_hash"] == doubled["_hash"])
    rows = hashed.join(doubled, alike).select(*(hashed[c] for c in LEDGER_COLUMNS), "stop", "in_log")
    # Numbered over all stops, so that no task has to sort all copies of one.
    with numbered_in_order(rows, [F.col("stop"), F.col("id")], 0, "_place") as placed:
        firsts = placed.groupBy("stop").agg(F.min("_place").alias("_first"))
        extra = placed.join(firsts, "stop").where(F.col("_place") - F.col("_first") >= F.col("in_log"))
        write_result(ledger.sparkSession, single.union(extra.select(*LEDGER_COLUMNS)), root)


def _by_month(log: DataFrame, ledger: DataFrame, counts: DataFrame) -> DataFrame:
    """Stops on each side, missing and extra ones, per country and month."""
    names = ["log_stops", "ledger_stops", "missing_stops", "extra_stops"]
    more, none = F.col("in_log") - F.col("in_ledger"), F.lit(0).cast("long")
    parts = [(log, {"log_stops": F.lit(1).cast("long")}), (ledger, {"ledger_stops": F.lit(1).cast("long")}),
             (counts, {"missing_stops": F.greatest(more, none), "extra_stops": F.greatest(-more, none)})]
    rows = [side.select("country_name", F.trunc("stop_date", "month").alias("stop_month"), *(found.get(n, none).alias(n) for n in names))
            for side, found in parts]
    return reduce(DataFrame.union, rows).groupBy("country_name", "stop_month").agg(*(F.sum(n).alias(n) for n in names))


def reconcile_ledger(log: DataFrame, ledger: DataFrame, out_root: str) -> DataFrame:
    """Compare delivered stops with the ledger: one row per country and month of the stops.

    Writes the tables ``missing_stops`` (data columns, ready to be numbered and
    appended) and ``extra_stops`` (ledger rows with their ids) under ``out_root``.
    Both sides are read more than once: give stored tables if they are large.
    """
    spark = ledger.sparkSession
    count_root, month_root = fs.join(out_root, "unequal_stops"), fs.join(out_root, "months")
    write_result(spark, _unequal(log, ledger), count_root)
    counts = read_result(spark, count_root)
    write_result(spark, _missing(counts), fs.join(out_root, "missing_stops"))
    _write_extra(ledger, counts, fs.join(out_root, "extra_stops"))
    write_result(spark, _by_month(log, ledger, counts), month_root)
    return read_result(spark, month_root)
