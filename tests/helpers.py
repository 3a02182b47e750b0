"""Comparison helpers for tests."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["user_behavior", "sensor_readings", "sensor_lines", "sensor_switches",
          "login_events", "order_events", "product_browses", "page_clicks",
          "text_lines", "tag_lists", "sensor_arrivals"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in pdf[list(cols)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_sort_key)


def _coarse(v):
    if isinstance(v, float):
        return float(f"{v:.6g}")
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _sort_key(row):
    return repr(_coarse(row))


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: pd.DataFrame, exp: pd.DataFrame, cols=None):
    """Multiset equality of rows; floats agree to a relative 1e-9."""
    cols = list(cols or exp.columns)
    for frame in (got, exp):
        for c in cols:
            if str(frame[c].dtype).startswith("datetime64"):
                if frame[c].dt.tz is not None:
                    frame[c] = frame[c].dt.tz_localize(None)
                frame[c] = frame[c].astype("datetime64[us]")
    g, e = rows(got, cols), rows(exp, cols)
    assert len(g) == len(e), f"row count {len(g)} != {len(e)}"
    diff = [(a, b) for a, b in zip(g, e) if not _same(a, b)]
    assert not diff, f"{len(diff)} rows differ, first: {diff[:3]}"
