"""Compare a Spark result with reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("market_snapshots", "landed_payloads", "csv_files")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v + 0.0
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def coarse(v):
    """The value with every float blanked, used to pair rows before a tolerant compare."""
    if isinstance(v, float):
        return "<float>"
    if isinstance(v, tuple):
        return tuple(coarse(x) for x in v)
    return v


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def duck_rows(data_dir: str, sql: str):
    return [tuple(norm(x) for x in r) for r in duck(data_dir).sql(sql).fetchall()]


def assert_same_rows(got, want):
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    buckets: dict = {}
    for g in got:
        buckets.setdefault(repr(coarse(g)), []).append(g)
    for w in want:
        cands = buckets.get(repr(coarse(w)), [])
        for i, g in enumerate(cands):
            if close(g, w):
                cands.pop(i)
                break
        else:
            near = cands[:1] or [None]
            raise AssertionError(f"row missing from the Spark result:\n duckdb {w}\n nearest {near[0]}")


def assert_same(df, data_dir: str, sql: str):
    assert_same_rows(spark_rows(df), duck_rows(data_dir, sql))
