"""Helpers that run a reference statement in DuckDB and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = (
    "leads",
    "responses",
    "stage2_responses",
    "holidays",
    "partners",
    "partner_leads",
    "funnel",
    "latest_responses",
    "run_log",
    "run_writes",
    "latest_versions",
)


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        p = Path(folder) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def canon(rows):
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def diff(spark_df, folder: str, sql: str, ordered: bool = False) -> str:
    """Empty string when the multisets (or sequences) of rows agree."""
    cols, expected = duck(folder, sql)
    got = spark_rows(spark_df)
    if list(spark_df.columns) != list(cols):
        return f"columns differ: {spark_df.columns} vs {cols}"
    if ordered:
        a = [tuple(_norm(v) for v in r) for r in got]
        b = [tuple(_norm(v) for v in r) for r in expected]
        return "" if a == b else f"order or rows differ (first spark rows {a[:3]}, duck {b[:3]})"
    a, b = canon(got), canon(expected)
    if a == b:
        return ""
    only_s = list((a - b).elements())[:3]
    only_d = list((b - a).elements())[:3]
    return f"{sum((a - b).values())} rows only in spark e.g. {only_s}; {sum((b - a).values())} only in duckdb e.g. {only_d}"
