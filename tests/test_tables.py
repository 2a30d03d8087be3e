"""Versioned tables: appends, atomic replacement and failed writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stoplens.sources.tables import TableChanged, VersionedTable

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


def test_append_and_replace(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA)
    table.create_if_missing()
    assert table.read().count() == 0
    table.append(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    table.append(spark.createDataFrame([(3, "c")], SCHEMA))
    assert sorted(r.id for r in table.read().collect()) == [1, 2, 3]
    before = table.current_path()
    table.replace(spark.createDataFrame([(9, "z")], SCHEMA))
    assert [r.id for r in table.read().collect()] == [9]
    assert table.current_path() != before
    # The previous version is still there and readable.
    assert table.read(before).count() == 3


def test_failed_replace_leaves_table_unchanged(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA)
    table.append(spark.createDataFrame([(1, "a")], SCHEMA))
    failing = spark.range(3).select(
        F.col("id"),
        F.when(F.col("id") < 2, F.lit("ok")).otherwise(F.raise_error(F.lit("boom"))).alias("name"),
    )
    with pytest.raises(Exception):
        table.replace(failing)
    assert [r.id for r in table.read().collect()] == [1]
    table.replace(spark.createDataFrame([(2, "b")], SCHEMA))
    assert [r.id for r in table.read().collect()] == [2]


def test_failed_append_leaves_table_unchanged(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA)
    table.append(spark.createDataFrame([(1, "a")], SCHEMA))
    failing = spark.range(0, 8, 1, 8).select(
        "id", F.when(F.col("id") < 7, F.lit("ok")).otherwise(F.raise_error(F.lit("boom"))).alias("name"))
    with pytest.raises(Exception):
        table.append(failing)
    assert [r.id for r in table.read().collect()] == [1]
    table.append(spark.createDataFrame([(2, "b")], SCHEMA))
    assert sorted(r.id for r in table.read().collect()) == [1, 2]


def test_replacement_never_loses_rows_appended_meanwhile(spark, scratch):
    rewriting, loading = (VersionedTable(spark, f"{scratch}/t", SCHEMA) for _ in range(2))
    loading.append(spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA))
    cleaned = rewriting.read().where("id > 1")
    loading.append(spark.createDataFrame([(3, "c")], SCHEMA))
    with pytest.raises(TableChanged):
        rewriting.replace(cleaned)
    assert sorted(r.id for r in loading.read().collect()) == [1, 2, 3]
    rewriting.replace(rewriting.read().where("id > 1"))
    assert sorted(r.id for r in loading.read().collect()) == [2, 3]


def test_append_moves_to_the_version_that_took_over(spark, scratch):
    table, other = (VersionedTable(spark, f"{scratch}/t", SCHEMA) for _ in range(2))
    table.append(spark.createDataFrame([(1, "a")], SCHEMA))
    seen = [table.current_path()]
    other.replace(spark.createDataFrame([(2, "b")], SCHEMA))
    # The first look still finds the old version, as if the other job had committed just after it.
    table.current_path = lambda: seen.pop() if seen else VersionedTable.current_path(table)
    table.append(spark.createDataFrame([(3, "c")], SCHEMA))
    assert sorted(r.id for r in other.read().collect()) == [2, 3]


def test_named_rows_are_appended_once(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t", SCHEMA)
    for name in ("batch1", "batch1", "batch11", "batch1"):
        table.append(spark.createDataFrame([(1, name)], SCHEMA), once=name)
    table.replace(table.read())
    table.append(spark.createDataFrame([(1, "again")], SCHEMA), once="batch1")
    assert sorted(r.name for r in table.read().collect()) == ["batch1", "batch11"]
