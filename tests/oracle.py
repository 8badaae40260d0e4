"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb
import pandas as pd


def duck(location: str) -> duckdb.DuckDBPyConnection:
    """An in-memory DuckDB with every table of ``location`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(location, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        target = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{target}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records: list[tuple]) -> list[tuple]:
    normed = [tuple(_norm(v) for v in r) for r in records]
    return sorted(normed, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(df, con, sql: str, ordered: bool = False) -> None:
    """Same column names and the same multiset of rows (order too when ``ordered``)."""
    cols, expected = duck_rows(con, sql)
    got = spark_rows(df)
    assert list(df.columns) == list(cols), (df.columns, cols)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in expected]
    a, b = rows_of(got), rows_of(expected)
    if a != b:
        missing = [r for r in b if r not in a][:5]
        extra = [r for r in a if r not in b][:5]
        raise AssertionError(f"{len(a)} rows vs {len(b)} expected; missing {missing}; extra {extra}")
