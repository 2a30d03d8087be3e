"""Exactly-once output folders for streaming micro-batches.

Each micro-batch writes its rows to its own folder ``batch-<id>-<attempt>``.
A batch whose folder already committed (has ``_SUCCESS``) is skipped when the
stream replays it after a restart, and a half-written attempt is left aside
and ignored by readers, so every batch counts exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stoplens.sources import fs


def _batch_prefix(batch_id: int) -> str:
    return f"batch-{batch_id:012d}-"


def committed_folders(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id to the folder of its committed attempt."""
    found: dict[int, str] = {}
    for name in sorted(fs.list_children(spark, root)):
        if not name.startswith("batch-"):
            continue
        parts = name.split("-")
        batch_id = int(parts[1])
        if batch_id not in found and fs.exists(spark, fs.join(root, name, "_SUCCESS")):
            found[batch_id] = fs.join(root, name)
    return found


def write_batch_once(spark: SparkSession, df: DataFrame, root: str, batch_id: int) -> bool:
    """Write ``df`` as batch ``batch_id`` unless that batch already committed."""
    prefix = _batch_prefix(batch_id)
    attempts = [n for n in fs.list_children(spark, root) if n.startswith(prefix)]
    if any(fs.exists(spark, fs.join(root, n, "_SUCCESS")) for n in attempts):
        return False
    df.write.mode("errorifexists").parquet(fs.join(root, f"{prefix}{len(attempts):04d}"))
    return True


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All committed batches as one DataFrame (empty with ``schema`` if none)."""
    folders = list(committed_folders(spark, root).values())
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def _snapshots(spark: SparkSession, root: str) -> dict[int, str]:
    """Batch id covered to the folder of each committed snapshot."""
    found = {}
    for name in fs.list_children(spark, root):
        if name.startswith("snapshot-") and fs.exists(spark, fs.join(root, name, "_SUCCESS")):
            found[int(name.split("-")[1])] = fs.join(root, name)
    return found


def read_compacted(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The newest snapshot plus every committed batch written after it."""
    snapshots = _snapshots(spark, root)
    covered = max(snapshots) if snapshots else -1
    folders = [f for b, f in committed_folders(spark, root).items() if b > covered]
    if snapshots:
        folders.append(snapshots[covered])
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def compact(spark: SparkSession, root: str, schema: T.StructType,
            fold: Callable[[DataFrame], DataFrame]) -> str | None:
    """Fold everything committed so far into a snapshot folder.

    ``fold`` reduces the rows to one per key (for running counts, the
    largest value). Readers then read the snapshot and only the batches
    after it; nothing is deleted. Returns the snapshot folder, or None when
    there is nothing new to fold.
    """
    batches = committed_folders(spark, root)
    snapshots = _snapshots(spark, root)
    if not batches or (snapshots and max(snapshots) >= max(batches)):
        return None
    target = fs.join(root, f"snapshot-{max(batches):012d}")
    fold(read_compacted(spark, root, schema)).write.mode("errorifexists").parquet(target)
    return target


def latest_batch(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The highest committed batch: the current state of a snapshot output."""
    folders = committed_folders(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folders[max(folders)])
