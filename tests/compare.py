"""Compare a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ["crimes", "street_lines", "api_payloads", "availability", "gazetteer",
          "postcode_requests", "custom_areas"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        v = pd.Timestamp(v)
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo is not None else v
        if v == v.normalize():
            return v.strftime("%Y-%m-%d")
        return v.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo is not None else v
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return out


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(_row_value(x)) for x in r) for r in df.collect()]


def _row_value(x):
    from pyspark.sql import Row
    if isinstance(x, Row):
        return tuple(_row_value(v) for v in x)
    if isinstance(x, list):
        return [_row_value(v) for v in x]
    return x


def assert_same_rows(df, sql: str, data_dir: str, ordered: bool = False):
    con = duck(data_dir)
    expected_df = con.execute(sql).df()
    got = spark_rows(df)
    expected = rows_of(expected_df)
    assert list(expected_df.columns) == df.columns, (list(expected_df.columns), df.columns)
    if not ordered:
        key = lambda r: repr(r)
        got, expected = sorted(got, key=key), sorted(expected, key=key)
    assert len(got) == len(expected), (len(got), len(expected))
    for a, b in zip(got, expected):
        assert a == b, (a, b)
