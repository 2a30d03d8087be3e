"""Keep the ledger current as checkpoint files keep landing.

Each micro-batch takes the lines that no earlier one had, cleans and numbers
them, and appends them to the ledger table that batch loads and reports use.
What was loaded is remembered per file, as ranges of line numbers, so this
memory grows with the files, not with their lines.

Progress lives in the checkpoint folder, so a restarted job resumes where it
stopped. A batch that is replayed after a crash finds its rows in the ledger
under the batch's name and adds nothing, so no line is loaded twice or skipped.

Ids are ``base + batch_id * 2**32 + position``: unique, larger than every id
the ledger held when the job first started (``base``, recorded once beside the
output), and increasing in load order within a batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stoplens.operators.cleaning import clean_stop_lines, rejects_of, with_reject_column
from stoplens.operators.sequence import load_order, numbered_in_order
from stoplens.plans.ingest import REJECT_SCHEMA
from stoplens.schema import LEDGER_COLUMNS
from stoplens.sources import fs
from stoplens.sources.batches import committed_folders, read_batches, write_batch_once
from stoplens.sources.raw import lines_once, number_lines
from stoplens.sources.tables import VersionedTable

BATCH_STRIDE = 1 << 32
RANGE_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("first_line", T.LongType()), T.StructField("last_line", T.LongType())]
)


def base_id(spark: SparkSession, out_root: str, ledger: VersionedTable) -> int:
    """The ledger's largest id when the job first started (0 if empty)."""
    marker = fs.join(out_root, "_base_id")
    known = fs.read_text(spark, marker)
    if known is None:
        ledger.create_if_missing()
        largest = ledger.read().agg(F.max("id")).first()[0] or 0
        fs.write_text_once(spark, marker, str(largest))
        known = fs.read_text(spark, marker)
    return int(known.strip())


def line_ranges(lines: DataFrame) -> DataFrame:
    """The different lines (source_file, line_no) as unbroken ranges: source_file, first_line, last_line.

    Only files with gaps are looked at line by line.
    """
    files = lines.groupBy("source_file").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"), F.count(F.lit(1)).alias("_lines"))
    whole = F.col("last_line") - F.col("first_line") + 1 == F.col("_lines")
    broken = lines.join(files.where(~whole).select("source_file"), "source_file", "left_semi")
    place = F.row_number().over(Window.partitionBy("source_file").orderBy("line_no"))
    parts = broken.withColumn("_run", F.col("line_no") - place).groupBy("source_file", "_run").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line"))
    return files.where(whole).drop("_lines").union(parts.drop("_run"))


def new_lines(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Each line once that is in none of the ``loaded`` ranges."""
    once = lines_once(lines)
    inside = (once["source_file"] == loaded["source_file"]) & once["line_no"].between(loaded["first_line"], loaded["last_line"])
    return once.join(loaded, inside, "left_anti")


def _start(lines: DataFrame, numbered: bool, ledger: VersionedTable, out_root: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    spark = ledger.spark
    base = base_id(spark, out_root, ledger)
    range_root, reject_root = fs.join(out_root, "loaded_lines"), fs.join(out_root, "rejects")

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id in committed_folders(spark, range_root):
            return
        start = base + batch_id * BATCH_STRIDE + 1
        loaded = read_batches(spark, range_root, RANGE_SCHEMA)
        # Rows, rejects and ranges all read the new lines.
        fresh = new_lines(batch if numbered else number_lines(batch), loaded).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            flagged = with_reject_column(clean_stop_lines(fresh, keep=("source_file", "line_no", "file_time")))
            write_batch_once(spark, rejects_of(flagged), reject_root, batch_id)
            loadable = flagged.where(F.col("reject_column").isNull()).drop("reject_column")
            with numbered_in_order(loadable, load_order(), start, id_col="id") as rows:
                rows = rows.withColumn(
                    "id", F.when(F.col("id") < start + BATCH_STRIDE, F.col("id")).otherwise(
                        F.raise_error(F.lit("a micro-batch exceeds 2**32 lines; lower maxFilesPerTrigger"))))
                ledger.append(rows.select(*LEDGER_COLUMNS), once=f"from{base}batch{batch_id}")
            # Last, so that a batch with its ranges needs nothing more.
            write_batch_once(spark, line_ranges(fresh.select("source_file", "line_no")), range_root, batch_id)
        finally:
            fresh.unpersist()

    writer = lines.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_incremental_load(raw_lines: DataFrame, ledger: VersionedTable, out_root: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the load of a raw-line stream (``intake.raw_stream``) into ``ledger``.

    Rejects and the ranges of loaded lines are kept under ``out_root``. With
    ``available_now`` the query processes what has landed and stops.
    """
    return _start(raw_lines, True, ledger, out_root, checkpoint, available_now)


def start_incremental_csv_load(csv_lines: DataFrame, ledger: VersionedTable, out_root: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Start the load of a CSV-file stream (``intake.csv_stream``), whose lines are numbered per file."""
    return _start(csv_lines, False, ledger, out_root, checkpoint, available_now)


def loaded_rows(out_root: str, ledger: VersionedTable) -> DataFrame:
    """The ledger's rows from the time that the incremental load first started."""
    return ledger.read().where(F.col("id") > base_id(ledger.spark, out_root, ledger))


def rejected_lines(spark: SparkSession, out_root: str) -> DataFrame:
    """Every line the incremental load has rejected so far."""
    return read_batches(spark, fs.join(out_root, "rejects"), REJECT_SCHEMA)
