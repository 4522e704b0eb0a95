"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["raw_recordings", "log_lines", "activity_facts", "activity_anomalies", "subject_dim",
          "activity_dim", "sensor_dim", "anomaly_dim", "alert_settings", "viewer_access",
          "smart_home_messages", "sensor_channels", "home_register", "longterm_facts", "longterm_anomalies"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(round(v, 6)) if isinstance(v, float) else str(v))
                 for v in row)


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_) or (
                math.isinf(float(a)) and float(a) == float(b))
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") or hasattr(b, "isoformat"):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def diff(spark_df, sql: str, folder: str, rel: float = 1e-6) -> str | None:
    """None when the Spark DataFrame equals the SQL result as a multiset of rows."""
    cols = list(spark_df.columns)
    cur = duck(folder).execute(sql)
    want_cols = [d[0] for d in cur.description]
    if sorted(cols) != sorted(want_cols):
        return f"columns differ: {cols} vs {want_cols}"
    order = [want_cols.index(c) for c in cols]
    w = sorted((tuple(_norm(r[i]) for i in order) for r in cur.fetchall()), key=_key)
    g = sorted((tuple(_norm(v) for v in r) for r in spark_df.collect()), key=_key)
    if len(g) != len(w):
        return f"row count {len(g)} vs {len(w)}"
    for a, b in zip(g, w):
        if not _close(a, b, rel):
            return f"row differs:\n spark {a}\n sql   {b}"
    return None
