"""Helpers for tests: the test data folder and result comparison with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("chat_lines", "stop_words", "top_games_responses", "streams_responses")


def data_root() -> str:
    """The folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def duckdb_result(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of `sql` over the stored tables in `folder`."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, str):
        # A final capital sigma may lower to either small sigma.
        return v.replace("\u03c2", "\u03c3")
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, np.ndarray):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalized_rows(names: list[str], rows: list[tuple], columns: list[str]) -> list[tuple]:
    """Rows reduced to `columns` (in that order) with comparable values."""
    index = [names.index(c) for c in columns]
    return [tuple(_norm_value(rec[i]) for i in index) for rec in rows]


def _sort_key(row):
    return tuple((x is None, repr(x)) for x in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, normalized_rows(cols, [tuple(r) for r in df.collect()], cols)


def assert_same_rows(df, sql: str, folder: str, ordered: bool = False) -> int:
    """Asserts the Spark result equals the SQL result as a multiset of rows
    (and in order when `ordered`). Returns the number of rows."""
    cols, got = spark_rows(df)
    names, rows = duckdb_result(sql, folder)
    want = normalized_rows(names, rows, cols)
    if not ordered:
        got = sorted(got, key=_sort_key)
        want = sorted(want, key=_sort_key)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing e.g. {missing}; unexpected e.g. {extra}"
        )
    return len(got)


def rows_of(df) -> list[tuple]:
    """The rows of a DataFrame, normalized and sorted, for equality checks."""
    _, rows = spark_rows(df)
    return sorted(rows, key=_sort_key)
