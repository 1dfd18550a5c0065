"""Comparison helpers: a Spark result against a DuckDB statement of it."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "trade_ticks feed_messages liquidations open_interest funding_rates sentiment exchanges symbols "
    "subscription_tiers api_keys user_subscriptions api_requests"
).split()


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype("int64")
    if isinstance(v, np.datetime64):
        return v.astype("datetime64[us]").astype("int64")
    if hasattr(v, "isoformat") and hasattr(v, "year") and not hasattr(v, "hour"):
        return pd.Timestamp(v).to_datetime64().astype("datetime64[us]").astype("int64")
    if hasattr(v, "hour") and hasattr(v, "tzinfo"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_datetime64().astype("datetime64[us]").astype("int64")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v) if not isinstance(v, (int, float)) else v) for v in row)


def _close(a, b, rel, abs_tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _round_key(row, digits=6):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, round(v, digits) if math.isfinite(v) else repr(v)))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((1, repr(v)))
    return tuple(out)


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-12, columns=None):
    """Multiset equality of rows, floats compared with a tolerance."""
    cols = columns or spark_df.columns
    got = rows_of(spark_df.toPandas(), cols)
    exp = rows_of(expected, cols)
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got.sort(key=_round_key)
    exp.sort(key=_round_key)
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, rel, abs_tol)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
