"""Comparison of Spark results with DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

TABLES = ["posts", "users", "post_types", "post_feed", "post_dump", "user_dump"]


def duckdb_result(folder: Path, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = folder / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, [tuple(_norm(v) for v in row) for row in cur.fetchall()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return int(v) if v == v.to_integral_value() else float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    """Columns and rows of a Spark result; timestamps as naive UTC (the tests run with TZ=UTC)."""
    rows = df.collect()
    return list(df.columns), [tuple(_norm(v) for v in row) for row in rows]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual: list[tuple], expected: list[tuple], order_by: list[int] | None = None) -> None:
    """Rows equal as multisets; with ``order_by``, the sort-key columns also appear in the same sequence.

    Rows tied on every sort-key column may come in either order.
    """
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if order_by:
        for i, (a, e) in enumerate(zip(actual, expected)):
            assert all(close(a[j], e[j]) for j in order_by), f"order differs at row {i}: {a} vs {e}"
    actual = sorted(actual, key=_key)
    expected = sorted(expected, key=_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert len(a) == len(e)
        assert all(close(x, y) for x, y in zip(a, e)), f"row {i}: {a} != {e}"
