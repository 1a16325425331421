"""Comparison of a Spark result with rows stated by DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["sales_history", "sales_horizon", "holiday_rules", "request_log"]


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False):
        row = []
        for v in rec:
            if v is pd.NaT or (not isinstance(v, (str, bytes, list, tuple)) and pd.isna(v)):
                row.append(None)
            elif isinstance(v, pd.Timestamp) and isinstance(v, dt.datetime):
                row.append(_norm(v))
            else:
                row.append(_norm(v))
        out.append(tuple(row))
    return out


def _close(a, b, rel: float = 1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(a - b) <= max(1e-6, rel * max(abs(a), abs(b)))
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    """Same columns in the same order and the same multiset of rows (floats to 1e-6 relative)."""
    got_cols = list(spark_df.columns)
    assert got_cols == list(expected.columns), (got_cols, list(expected.columns))
    got = _rows(spark_df.toPandas())
    want = _rows(expected)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"

    def sort_key(row):
        return tuple((v is None, round(v, 4) if isinstance(v, float) else
                      (v.isoformat() if isinstance(v, (dt.date, dt.datetime)) else v)) if not isinstance(v, bool)
                     else (False, int(v)) for v in row)

    got.sort(key=lambda r: [str(x) for x in sort_key(r)])
    want.sort(key=lambda r: [str(x) for x in sort_key(r)])
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row {g} != {w}"
