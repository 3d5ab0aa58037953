"""Comparison helpers: Spark results against DuckDB or plain Python."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "properties_2017", "predictions_2017", "airconditioningtype", "architecturalstyletype", "buildingclasstype",
    "heatingorsystemtype", "propertylandusetype", "storytype", "typeconstructiontype",
    "sales_delivery_1", "sales_delivery_2", "sales_delivery_3", "sales_delivery_4",
]


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    return con


def _norm(v, digits):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, digits - 1 - mag)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(r) for r in df.collect()]


def _close(x, y, rel):
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=rel, abs_tol=rel)
    return x == y


def assert_same_rows(actual, expected, digits: int = 9):
    """Order-insensitive multiset equality; doubles agree to a relative
    ``10 ** -digits`` (rows are paired after sorting on rounded values)."""
    def key(r):
        return repr(tuple(_norm(v, 6) for v in r))

    def plain(r):
        return tuple(float(v) if isinstance(v, Decimal) else v for v in r)

    a = sorted((plain(r) for r in actual), key=key)
    e = sorted((plain(r) for r in expected), key=key)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    rel = 10.0 ** -digits
    for x, y in zip(a, e):
        assert len(x) == len(y) and all(_close(u, v, rel) for u, v in zip(x, y)), f"{x} != {y}"


def assert_matches_sql(df, con, sql: str, digits: int = 9):
    expected = con.execute(sql).fetchall()
    assert_same_rows(rows_of_spark(df), expected, digits)
