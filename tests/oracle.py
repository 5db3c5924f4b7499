"""Comparing query results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in sorted(os.listdir(data_dir)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{f}')")
    return con


def normalize(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if value == 0:
            return 0.0
        return float(f"{value:.{digits}g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def rows_of(df, digits: int = 9) -> list[tuple]:
    return sorted((tuple(normalize(v, digits) for v in r) for r in df.collect()), key=_sort_key)


def sql_rows(con, sql: str, digits: int = 9) -> list[tuple]:
    return sorted((tuple(normalize(v, digits) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)
