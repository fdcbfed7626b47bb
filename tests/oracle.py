"""Compare a Spark result with SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import numpy as np
from duckdb.sqltypes import DOUBLE

TABLES = ("sale", "sale_details", "sales_export", "monthly_sales", "model_runs", "stock_levels")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.create_function("expm1", lambda x: float(np.expm1(x)), [DOUBLE], DOUBLE,
                        null_handling="default")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "toArray"):
        return tuple(_norm(float(x), digits) for x in v.toArray())
    return v


def rows_of(df, columns=None, digits: int = 6) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.select(*cols).collect())


def sql_rows(base: str, sql: str, columns, digits: int = 6) -> Counter:
    con = duck(base)
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i], digits) for i in idx) for row in rel.fetchall())


def _close(a, b, tol: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _pair_leftovers(missing: Counter, extra: Counter, tol: float) -> None:
    """Cancel rows that differ only by float noise beyond the rounding digits."""
    for row in list(missing.elements()):
        for cand in list(extra):
            if extra[cand] and _close(row, cand, tol):
                extra[cand] -= 1
                missing[row] -= 1
                break
    missing += Counter()
    extra += Counter()


def compare(got: Counter, want: Counter, tol: float = 1e-6) -> tuple[Counter, Counter]:
    missing, extra = want - got, got - want
    if missing and extra and sum(missing.values()) <= 5000:
        _pair_leftovers(missing, extra, tol)
    return missing, extra


def assert_same(df, base: str, sql: str, columns=None, digits: int = 6) -> None:
    cols = list(columns or df.columns)
    got = rows_of(df, cols, digits)
    want = sql_rows(base, sql, cols, digits)
    missing, extra = compare(got, want)
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}")
