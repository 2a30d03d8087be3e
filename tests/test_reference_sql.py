"""Each query against the SQL text stored beside it, run by DuckDB.

Both run over the odd-rows copy of the tables (nulls, repeated rows and
repeated keys); results must be equal as multisets of rows, with the same
column names.
"""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb
import pytest

from stoplens.operators import reference_sql, reference_sql_names
from stoplens.plans import dataset

TABLES = ["stop_ledger", "stop_log_raw", "stop_requests", "form_choices"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.9g}")
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


@pytest.fixture(scope="module")
def duck(odd):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", reference_sql_names())
def test_query_equals_reference_sql(spark, duck, odd, name):
    df = getattr(dataset, name)(spark, odd)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    result = duck.execute(reference_sql(name))
    columns = [d[0] for d in result.description]
    expected = sorted((tuple(_norm(x) for x in r) for r in result.fetchall()), key=_key)
    assert df.columns == columns
    assert got == expected
