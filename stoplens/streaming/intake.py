"""Streaming sources: raw stop lines and prediction requests as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stoplens.operators.cleaning import clean_stop_lines, with_reject_column
from stoplens.schema import RAW_SCHEMA, RAW_TEXT_COLUMNS, REQUEST_SCHEMA

# Files count however late they arrive; Spark would skip those a week older than the newest.
MAX_FILE_AGE = "36500d"


def raw_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw stop lines (the raw log's schema, CSV fields as text) from new files
    under ``path``, oldest files first."""
    reader = spark.readStream.schema(RAW_SCHEMA).option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def csv_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New CSV files under ``path``: the CSV text columns in their standard
    order (header line skipped), the file's path and landing time, and the
    block each line was read from. ``incremental.start_incremental_csv_load``
    numbers the lines of each micro-batch. A file is read once: the source
    remembers the paths it has processed, so a same-path redelivery is skipped.
    """
    schema = T.StructType([T.StructField(c, T.StringType()) for c in RAW_TEXT_COLUMNS])
    reader = spark.readStream.schema(schema).option("header", True).option("escape", '"').option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path).select(
        "*",
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Prediction requests from new files under ``path``."""
    reader = spark.readStream.schema(REQUEST_SCHEMA).option("latestFirst", "false").option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def checked_lines(raw: DataFrame) -> DataFrame:
    """Each (file, line) once, cleaned, with ``reject_column`` for overlong text.

    The key of every line stays in the stream's state, so that no new line is
    taken for late and no copy counts twice, whenever they arrive. For long
    runs keep that state on disk, with the RocksDB state store.
    """
    once = raw.dropDuplicates(["source_file", "line_no"])
    return with_reject_column(clean_stop_lines(once, keep=("source_file", "line_no", "file_time")))


def accepted_lines(raw: DataFrame) -> DataFrame:
    """Deduplicated cleaned lines that fit the ledger."""
    return checked_lines(raw).where(F.col("reject_column").isNull())
