"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import json
import os
from collections import Counter

import duckdb

# Tables each folder holds, registered in DuckDB as views under their names.
TABLES = ("terminal_counts", "grid_cells", "weather_daily", "holiday_dates",
          "study_cells", "extract_files")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value, json_column: bool = False):
    if value is None:
        return None
    if json_column and isinstance(value, str):
        obj = json.loads(value)
        return tuple(sorted((k, _num_text(v)) for k, v in obj.items()))
    if isinstance(value, float):
        if value != value:
            return "NaN"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "tolist"):
        return _norm(value.tolist())
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _num_text(v):
    # Double texts compare by value; other texts exactly.
    if isinstance(v, str):
        try:
            if v.strip() and any(ch.isdigit() for ch in v) and v.replace(".", "", 1).replace("-", "", 1).replace("E", "", 1).isdigit():
                return round(float(v), 9)
        except ValueError:
            pass
    return v


def normalised(rows, columns) -> Counter:
    json_cols = [c == "json" for c in columns]
    return Counter(tuple(_norm(v, j) for v, j in zip(row, json_cols)) for row in rows)


def assert_same(df, sql: str, root: str, check_order_free: bool = True) -> int:
    """Rows of ``df`` equal the rows of ``sql`` as multisets; returns the row count."""
    con = duck(root)
    rel = con.sql(sql)
    want_cols = [d[0] for d in rel.description]
    assert list(df.columns) == want_cols, (df.columns, want_cols)
    want = normalised(rel.fetchall(), want_cols)
    got = normalised([tuple(r) for r in df.collect()], list(df.columns))
    if got != want:
        extra = list((got - want).items())[:5]
        lost = list((want - got).items())[:5]
        raise AssertionError(f"rows differ: {sum((got - want).values())} unexpected, "
                             f"{sum((want - got).values())} missing\nunexpected: {extra}\nmissing: {lost}")
    return sum(got.values())
