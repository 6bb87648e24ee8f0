"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("tier_events", "landing_lines", "ingested_files", "user_profiles", "mrr_reporting", "events")


def duck(lake_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{lake_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 6))
    if isinstance(v, decimal.Decimal):
        return (1, round(float(v), 6))
    if isinstance(v, bool):
        return (2, v)
    if isinstance(v, int):
        return (1, v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def rows_of_spark(df) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> list[tuple]:
    return sorted(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark-only {len(list((ca - cb).elements()))}: {only_a}\nsql-only {len(list((cb - ca).elements()))}: {only_b}"
