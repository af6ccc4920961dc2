"""Helpers shared by the tests: the data folder, DuckDB views and row normalisation."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG_TABLES = ("log_files", "access_lines", "feed_lines", "access_records", "client_flags")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LOG_TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return ("ts", delta.days * 86_400_000_000 + delta.seconds * 1_000_000 + delta.microseconds)
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def spark_rows(df: DataFrame, digits: int = 9) -> Counter:
    """Rows as a multiset, with timestamps as UTC microseconds whatever the session zone."""
    cols = [
        F.struct(F.lit("ts").alias("k"), F.unix_micros(F.col(f.name)).alias("v")).alias(f.name)
        if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    out = Counter()
    for row in df.select(*cols).collect():
        out[tuple(tuple(v) if isinstance(v, T.Row) else _norm(v, digits) for v in row)] += 1
    return out


def duckdb_rows(con: duckdb.DuckDBPyConnection, sql: str, digits: int = 9) -> Counter:
    out = Counter()
    for row in con.execute(sql).fetchall():
        out[tuple(_norm(v, digits) for v in row)] += 1
    return out


def diff(a: Counter, b: Counter, n: int = 5) -> str:
    only_a = list((a - b).elements())[:n]
    only_b = list((b - a).elements())[:n]
    return f"only in first: {only_a}\nonly in second: {only_b}"
