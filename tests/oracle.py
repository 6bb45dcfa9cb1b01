"""Comparing a Spark result with a SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter

import duckdb

TABLES = ("atoms", "positions", "relations", "extensions", "indications")


def _norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 9)
    return value


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the snapshot's tables registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    con.close()
    return cols, rows


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_sorted(cols: list[str], rows: list[tuple], keys) -> None:
    """Assert that rows are in ascending order of the key columns."""
    idx = [cols.index(k) for k in keys]
    projected = [tuple(r[i] for i in idx) for r in rows]
    assert projected == sorted(projected), f"rows are not sorted by {keys}"


def assert_same_rows(df, sql: str, folder: str, order_keys=()) -> int:
    """Assert that the DataFrame and the SQL give the same rows (as a multiset).

    With ``order_keys`` the Spark rows must also come sorted by those columns.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, folder)
    assert s_cols == d_cols, (s_cols, d_cols)
    sc, dc = Counter(s_rows), Counter(d_rows)
    missing = list((dc - sc).items())[:5]
    extra = list((sc - dc).items())[:5]
    assert sc == dc, f"rows differ: {len(s_rows)} vs {len(d_rows)}; only in SQL {missing}; only in Spark {extra}"
    if order_keys:
        assert_sorted(s_cols, s_rows, order_keys)
    return len(s_rows)
