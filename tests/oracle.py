"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

from gatehouse.sources.tables import MARKETPLACE_TABLES


def run_reference(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in MARKETPLACE_TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(value):
    if value is None:
        return (0, "")
    if isinstance(value, float):
        if math.isnan(value):
            return (0, "")
        return (1, round(value, 6))
    if isinstance(value, pd.Timestamp):
        return (1, value.to_pydatetime().replace(tzinfo=None).isoformat())
    if isinstance(value, dt.datetime):
        return (1, value.replace(tzinfo=None).isoformat())
    if isinstance(value, dt.date):
        return (1, dt.datetime(value.year, value.month, value.day).isoformat())
    if isinstance(value, (int, bool)) or hasattr(value, "item"):
        value = value.item() if hasattr(value, "item") else value
        return (1, float(value) if not isinstance(value, bool) else value)
    return (1, str(value))


def _rows(frame: pd.DataFrame) -> list[tuple]:
    frame = frame.astype(object).where(frame.notna(), None)
    return sorted(tuple(_norm(v) for v in row) for row in frame.itertuples(index=False))


def assert_matches(spark_df, sql: str, source_dir: str, columns: list[str] | None = None):
    """Same multiset of rows (floats to 1e-6) and same column names."""
    got = spark_df.toPandas()
    want = run_reference(sql, source_dir)
    columns = columns or list(got.columns)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    got_rows, want_rows = _rows(got[columns]), _rows(want[columns])
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    for g, w in zip(got_rows, want_rows):
        assert g == w, (g, w)
