"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["deals", "products", "accounts", "deal_inserts", "api_requests"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, Decimal):
        return ("num", float(v)) if abs(v) > 10 ** 15 else ("num", v.normalize())
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else float(f"{v:.10g}"))
    if isinstance(v, int):
        return ("num", Decimal(v))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _fix(row):
    out = []
    for v in row:
        n = _norm(v)
        if isinstance(n, tuple) and len(n) == 2 and n[0] == "num" and isinstance(n[1], Decimal):
            n = ("num", float(f"{float(n[1]):.10g}")) if n[1] != n[1].to_integral_value() else ("num", n[1])
        out.append(n)
    return tuple(out)


def rows_equal(spark_df, con, sql: str):
    """Compare as multisets; returns (ok, message)."""
    got_cols = spark_df.columns
    got = Counter(_fix(tuple(r)) for r in spark_df.collect())
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = Counter(_fix(r) for r in res.fetchall())
    if got_cols != want_cols:
        return False, f"columns differ: {got_cols} vs {want_cols}"
    if got != want:
        extra = list((got - want).elements())[:3]
        missing = list((want - got).elements())[:3]
        return False, f"{sum(got.values())} vs {sum(want.values())} rows; spark-only {extra}; duckdb-only {missing}"
    return True, f"{sum(got.values())} rows"


def same_rows(left, right) -> bool:
    """Two DataFrames hold the same rows, as multisets (nulls allowed)."""
    return Counter(map(tuple, left.collect())) == Counter(map(tuple, right.collect()))
