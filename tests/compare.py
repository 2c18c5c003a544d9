"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, max(digits - 1 - mag, 0) if abs(v) >= 1 else digits + 2)
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_spark(df, digits: int = 9) -> Counter:
    cols = df.columns
    return Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.collect())


def rows_of_duck(con, sql: str, columns: list[str], digits: int = 9) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    missing = [c for c in columns if c not in names]
    assert not missing, f"reference SQL lacks columns {missing}"
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i], digits) for i in idx) for r in rel.fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _pair_off(extra: Counter, lost: Counter) -> tuple[Counter, Counter]:
    """Match leftover rows that agree within float tolerance (rounding boundaries)."""
    extra, lost = Counter(extra), Counter(lost)
    for row in list(extra):
        for other in list(lost):
            while extra[row] > 0 and lost[other] > 0 and _close(row, other):
                extra[row] -= 1
                lost[other] -= 1
    return +extra, +lost


def assert_same(df, con, sql: str, digits: int = 9):
    got = rows_of_spark(df, digits)
    want = rows_of_duck(con, sql, df.columns, digits)
    extra, lost = _pair_off(got - want, want - got)
    assert not extra and not lost, (
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}; "
        f"{sum(lost.values())} missing rows, e.g. {list(lost)[:3]}"
    )
