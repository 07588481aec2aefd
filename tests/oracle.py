"""Comparing a Spark result with DuckDB over the same Parquet tables, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ["accounts", "containers", "lifecycle_rules", "listings", "payloads", "change_events",
          "requests", "transfer_requests", "transfer_results", "documents"]


def norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (1, round(v, 6))
    if isinstance(v, int):
        return (1, float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (1, v.astimezone(dt.timezone.utc).isoformat())
    if isinstance(v, dt.date):
        return (1, v.isoformat())
    if isinstance(v, (bytes, bytearray, memoryview)):
        return (1, bytes(v).hex())
    if isinstance(v, (list, tuple)):
        return (1, tuple(norm(x) for x in v))
    return (1, v)


def connect(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def spark_rows(df):
    cols = df.columns
    return sorted(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(con, sql):
    return sorted(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())
