"""Comparing a Spark result with DuckDB running SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["telco_raw", "score_requests", "staging_customer", "contract_type", "payment_method"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set timezone = 'UTC'")
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6))
                 for x in row)


def _close(a, b, rel=1e-6, abs_=1e-9):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def rows_equal(spark_rows, duck_rows, ordered: bool = False, rel: float = 1e-6):
    """Assert both row lists hold the same rows (order ignored unless ``ordered``)."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    if not ordered:
        a.sort(key=_key)
        b.sort(key=_key)
    for x, y in zip(a, b):
        assert _close(x, y, rel), f"rows differ:\n spark  {x}\n duckdb {y}"


def check_against_sql(df, sql: str, data_dir: str, ordered: bool = False, rel: float = 1e-6):
    con = duck(data_dir)
    rel_ = con.sql(sql)
    cols = rel_.columns
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    rows_equal(df.collect(), rel_.fetchall(), ordered=ordered, rel=rel)
