"""Compares Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "encounter", "diagnosis_event", "patient", "care_team", "calendar_day", "age_dim",
    "department", "coverage", "provider", "diagnosis_code", "value_set", "external_visit",
)


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def diff(spark_counter: Counter, duck_counter: Counter, limit: int = 5) -> str:
    only_spark = list((spark_counter - duck_counter).elements())[:limit]
    only_duck = list((duck_counter - spark_counter).elements())[:limit]
    return (
        f"spark={sum(spark_counter.values())} duck={sum(duck_counter.values())}\n"
        f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
    )
