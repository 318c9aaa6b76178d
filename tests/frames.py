"""Helpers to compare a Spark result with a DuckDB result as unordered row sets."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

TABLES = ("charge_records", "charge_amendments", "statute_catalog")


def duckdb_result(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime.combine(v, datetime.time())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, label: str = ""):
    got = spark_df.toPandas()
    cols = list(spark_df.columns)
    assert list(expected.columns) == cols, f"{label}: columns {list(expected.columns)} != {cols}"
    a, b = rows(got, cols), rows(expected, cols)
    assert len(a) == len(b), f"{label}: {len(a)} rows != {len(b)} expected"
    for x, y in zip(a, b):
        assert x == y, f"{label}: first difference\n got      {x}\n expected {y}"
