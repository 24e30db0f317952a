"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["exchange_rates", "daily_responses", "range_responses", "backfill_requests", "upload_lines", "load_runs", "load_rows", "orders"]


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float):
            key.append((1, "nan" if math.isnan(v) else f"{v:.10g}"))
        else:
            key.append((2, repr(v)))
    return key


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual_rows, expected_rows, ordered: bool = False, context: str = ""):
    """Rows equal as multisets (or as sequences when ``ordered``), floats to 1e-9."""
    a = [tuple(_norm(v) for v in r) for r in actual_rows]
    e = [tuple(_norm(v) for v in r) for r in expected_rows]
    assert len(a) == len(e), f"{context}: {len(a)} rows, expected {len(e)}"
    if not ordered:
        a.sort(key=_sort_key)
        e.sort(key=_sort_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{context}: row width {len(x)} vs {len(y)}"
        assert all(_same(p, q) for p, q in zip(x, y)), f"{context}: row {i} differs:\n  got      {x}\n  expected {y}"


def assert_sorted(rows, key, context: str = ""):
    """Rows are in non-decreasing order of ``key(row)``; equal keys may come in any order."""
    keys = [key(r) for r in rows]
    for i in range(1, len(keys)):
        assert keys[i - 1] <= keys[i], f"{context}: rows {i - 1} and {i} out of order: {rows[i - 1]} / {rows[i]}"


def assert_matches_sql(df, data_dir: str, sql: str, order_key=None, context: str = ""):
    """Same columns and rows as the SQL; with ``order_key``, also sorted by it."""
    cols, expected = duckdb_rows(data_dir, sql)
    assert df.columns == cols, f"{context}: columns {df.columns} vs {cols}"
    actual = df.collect()
    assert_same_rows([tuple(r) for r in actual], expected, context=context)
    if order_key is not None:
        assert_sorted(actual, order_key, context=context)
