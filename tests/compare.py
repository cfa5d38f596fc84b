"""Compare a Spark result with the same result stated in SQL and run in DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import decimal

import duckdb
import numpy as np
import pandas as pd

TABLES = [
    "sensor_readings", "grid_stations", "station_updates", "power_generation", "power_demand",
    "weather_payloads", "grid_messages", "outage_records", "market_prices", "generation_costs",
    "emission_factors", "reading_specs", "region_time_zones",
]


def duckdb_rows(sql: str, root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (bytes, str)):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def _scalar_missing(x) -> bool:
    if x is None or x is pd.NaT:
        return True
    if isinstance(x, float):
        return False
    try:
        return bool(pd.isna(x)) if not hasattr(x, "__len__") else False
    except (TypeError, ValueError):
        return False


def _rows(df: pd.DataFrame) -> list[tuple]:
    return [tuple(None if _scalar_missing(x) else _norm(x) for x in rec) for rec in df.itertuples(index=False, name=None)]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(v)))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((2, f"{float(v):.6e}"))
        else:
            out.append((1, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if a == "NaN" or b == "NaN":
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(spark_df, sql: str, root: str, rel: float = 1e-9) -> None:
    gcols, grows = spark_rows(spark_df)
    wcols, wrows = duckdb_rows(sql, root)
    assert list(gcols) == list(wcols), (list(gcols), list(wcols))
    g = sorted((tuple(_norm(x) for x in r) for r in grows), key=_key)
    w = sorted((tuple(_norm(x) for x in r) for r in wrows), key=_key)
    assert len(g) == len(w), f"row count {len(g)} != {len(w)}"
    for i, (a, b) in enumerate(zip(g, w)):
        assert all(_close(x, y, rel) for x, y in zip(a, b)), f"row {i}: spark {a} != sql {b}"
