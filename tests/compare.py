"""Comparison of Spark results with DuckDB runs of the SQL definitions."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("customer_data", "subscription_events", "usage_data", "fx_rates")


def duck_connection(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    return v


def _sort_key(row):
    return tuple((v is None, "" if v is None else str(_norm(v))) for v in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_rows(actual_rows, expected_rows, columns=None, label=""):
    """Both sides as multisets of tuples; floats compared with a tight tolerance."""
    a = sorted((tuple(r) for r in actual_rows), key=_sort_key)
    e = sorted((tuple(r) for r in expected_rows), key=_sort_key)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_) or not all(_close(x, y) for x, y in zip(ra, re_)):
            raise AssertionError(f"{label}: row {i} differs\n actual:   {ra}\n expected: {re_}\n columns: {columns}")


def compare_with_sql(df, sql: str, source_dir: str, label: str = "") -> int:
    con = duck_connection(source_dir)
    rel = con.execute(sql)
    expected_cols = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert df.columns == expected_cols, f"{label}: columns {df.columns} != {expected_cols}"
    actual = [tuple(r) for r in df.collect()]
    assert_same_rows(actual, expected, df.columns, label)
    return len(actual)
