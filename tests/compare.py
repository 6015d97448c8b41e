"""Row-set comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("observations", "station_lines", "country_names", "precip_grid", "api_requests", "day_predictions")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-9):
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    if not ordered:
        left = sorted(left, key=_key)
        right = sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"row {i}: width {len(a)} != {len(b)}"
        assert _close(a, b, rel), f"row {i}: {a} != {b}"
