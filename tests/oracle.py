"""Run reference SQL on DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as _dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("material_movements", "material_stock", "cdc_envelopes", "safety_stock_backup",
          "lineitem", "part", "supplier", "events")


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    """Result of ``sql`` with every input table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _cell(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, _dt.datetime):
        value = value.replace(tzinfo=None)
        if value.time() == _dt.time(0):
            return value.date().isoformat()
        return value.isoformat()
    if isinstance(value, _dt.date):
        return value.isoformat()
    return value


def rows(frame: pd.DataFrame) -> list[tuple]:
    """Rows as sorted tuples of normalised cells."""
    frame = frame.astype(object).where(frame.notna(), None)
    out = [tuple(_cell(v) for v in row) for row in frame.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, sql: str, tables_dir: str) -> int:
    """Assert that a Spark DataFrame and the SQL give the same multiset of rows."""
    expected = duckdb_frame(sql, tables_dir)
    actual = spark_df.toPandas()
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a, e = rows(actual), rows(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"\n got {x}\nwant {y}"
    return len(a)
