"""Run a DuckDB statement over the raw tables and compare it with a Spark result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

RAW_TABLES = [
    "fuel_codes",
    "brand_register",
    "station_loads",
    "price_loads",
    "lov_payloads",
    "price_payloads",
    "price_requests",
]


def duckdb_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = Path(root) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, places)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalized(rows, places: int = 6) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, repr(x)) for x in r))


def assert_same_rows(spark_df, root: str, sql: str, places: int = 6) -> None:
    cols, expected = duckdb_rows(root, sql)
    got = spark_df.select(*cols).collect()
    e, g = normalized(expected, places), normalized([tuple(r) for r in got], places)
    assert len(g) == len(e), f"row count {len(g)} != expected {len(e)}"
    diffs = [(a, b) for a, b in zip(g, e) if a != b]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
