"""Order-insensitive comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_result(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _plain(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    return v


def _sort_key(row, digits):
    out = []
    for x in row:
        if x is None:
            out.append((1, ""))
        elif isinstance(x, float):
            out.append((0, f"{round(x, digits):.{digits}f}"))
        else:
            out.append((0, str(x)))
    return out


def _close(a, b, rel, abs_tol):
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def rows_of(df: pd.DataFrame) -> list[tuple]:
    return [tuple(_plain(v) for v in rec) for rec in df.itertuples(index=False, name=None)]


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6, abs_tol: float = 1e-9, digits: int = 4):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = sorted(rows_of(got), key=lambda r: _sort_key(r, digits))
    w = sorted(rows_of(want), key=lambda r: _sort_key(r, digits))
    for a, b in zip(g, w):
        assert len(a) == len(b)
        assert all(_close(x, y, rel, abs_tol) for x, y in zip(a, b)), (a, b)


def assert_same(spark_df, sql: str, data_dir: str, rel: float = 1e-6) -> None:
    """Same columns, same row count and the same rows within a relative tolerance."""
    assert_frames_match(spark_df.toPandas(), duckdb_result(sql, data_dir), rel=rel)
