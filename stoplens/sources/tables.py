"""The ledger and result tables as versioned Parquet folders.

A table lives under one root folder. Each version is a complete Parquet folder
``v<number>`` that counts once Spark's job commit has written its ``_SUCCESS``
marker. Readers take the highest committed version, so

* an append writes its own folder ``v<number>-<append>`` beside the current
  version, which counts, whole, once it has its own ``_SUCCESS`` marker;
* a replacement writes a whole new version; the previous content stays
  readable until the new version commits, and a failed job leaves the table
  as it was (its half-written folder never gets a marker). A replacement made
  from rows read earlier fails if others were appended since.

Old versions are kept; their retention is the operator's choice. This is the
smallest stand-in for a transactional table format when none is installed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stoplens.sources import fs

_PREFIX = "v"
_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class TableChanged(RuntimeError):
    """Another job changed the table in a way that would lose rows."""


class VersionedTable:
    """A Parquet table with atomic appends and atomic full replacement."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._known: list[str] | None = None  # the folders that this object has read or written

    def _versions(self) -> list[int]:
        found = []
        for name in fs.list_children(self.spark, self.root):
            if name.startswith(_PREFIX) and name[len(_PREFIX):].isdigit():
                if fs.exists(self.spark, fs.join(self.root, name, "_SUCCESS")):
                    found.append(int(name[len(_PREFIX):]))
        return sorted(found)

    def _all_numbers(self) -> list[int]:
        return [
            int(n[len(_PREFIX):])
            for n in fs.list_children(self.spark, self.root)
            if n.startswith(_PREFIX) and n[len(_PREFIX):].isdigit()
        ]

    def _folder(self, number: int) -> str:
        return fs.join(self.root, f"{_PREFIX}{number:08d}")

    def exists(self) -> bool:
        return bool(self._versions())

    def current_path(self) -> str:
        versions = self._versions()
        if not versions:
            raise FileNotFoundError(f"table at {self.root} has no committed version")
        return self._folder(versions[-1])

    def create_if_missing(self) -> None:
        """Create an empty first version with the table's schema."""
        if not self.exists():
            empty = self.spark.createDataFrame([], self.schema)
            empty.write.mode("errorifexists").parquet(self._folder(self._next_number()))

    def _next_number(self) -> int:
        numbers = self._all_numbers()
        return (max(numbers) + 1) if numbers else 1

    def read(self, version: str | None = None) -> DataFrame:
        """The committed content, as of now, of the current version or an earlier one's path."""
        folders = self._committed(version or self.current_path())
        if version is None:
            self._known = folders
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _committed(self, version: str) -> list[str]:
        return [version, *(f for f in self._appends(version) if fs.exists(self.spark, fs.join(f, "_SUCCESS")))]

    def _appends(self, version: str) -> list[str]:
        prefix = version.rsplit("/", 1)[-1] + "-"
        return [fs.join(self.root, n) for n in fs.list_children(self.spark, self.root) if n.startswith(prefix)]

    def append(self, df: DataFrame, once: str | None = None) -> str:
        """Add rows to the current version, all or none; returns their folder.

        ``once`` names the rows: if some were appended under that name before, to
        this version or an earlier one, nothing happens. If another version takes
        the current one's place meanwhile, the rows are added to that one.
        """
        self.create_if_missing()
        if once:
            for name in fs.list_children(self.spark, self.root):
                if f"-{once}-" in name and fs.exists(self.spark, fs.join(self.root, name, "_SUCCESS")):
                    return fs.join(self.root, name)
        while True:
            current = self.current_path()
            tries = len(self._appends(current)) + 1
            target = f"{current}-{once}-{tries:08d}" if once else f"{current}-{tries:08d}"
            self._conform(df).write.mode("errorifexists").option(_MARKER_OPTION, "false").parquet(target)
            if self.current_path() == current:
                break
        fs.write_text_once(self.spark, fs.join(target, "_SUCCESS"), "")
        if self._known:
            self._known.append(target)
        return target

    def replace(self, df: DataFrame) -> str:
        """Write ``df`` as a new version; it becomes current when it commits.

        Fails, and leaves the table as it is, if rows were added or replaced
        since this object last read the table, or else since the call: the new
        version would lack them.
        """
        known = self._known or (self._committed(self.current_path()) if self.exists() else [])
        target = self._folder(self._next_number())
        # The marker that makes the version count comes last, after the check.
        self._conform(df).write.mode("errorifexists").option(_MARKER_OPTION, "false").parquet(target)
        if self.exists() and sorted(self._committed(self.current_path())) != sorted(known):
            raise TableChanged(f"{self.root} changed since it was read: read it again and repeat the replacement")
        fs.write_text_once(self.spark, fs.join(target, "_SUCCESS"), "")
        self._known = [target]
        return target

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in self.schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder: ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(fs.join(data_dir, f"{name}.parquet"))


def write_result(spark: SparkSession, df: DataFrame, root: str, keep_order: bool = False) -> str:
    """Write a result table as a new version that replaces the previous run's.

    With ``keep_order`` the rows go to one file in their sorted order; use it
    only for aggregated results whose size does not grow with the ledger rows.
    Returns the folder of the new version.
    """
    out = df.coalesce(1) if keep_order else df
    return VersionedTable(spark, root, df.schema).replace(out)


def read_result(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a result table written by ``write_result``."""
    table = VersionedTable(spark, root, T.StructType([]))
    return spark.read.parquet(table.current_path())


def table_create(spark: SparkSession, root: str, schema: T.StructType) -> VersionedTable:
    """The table at ``root``, created empty with ``schema`` if it has no version."""
    table = VersionedTable(spark, root, schema)
    table.create_if_missing()
    return table


def table_append(df: DataFrame, table: VersionedTable) -> None:
    """Append ``df`` to ``table`` in one job commit (no deduplication)."""
    table.append(df)


def table_scan(table: VersionedTable) -> DataFrame:
    """Every row and column of the table's committed content."""
    return table.read()
