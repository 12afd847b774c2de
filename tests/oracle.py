"""Comparing a Spark result with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["bill_customer", "inv_head", "statement_file", "billing_run", "delivery_log", "mail_log_text", "monthly_statement"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = f"{folder}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value else value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=repr)


def assert_same(df, sql: str, folder: str) -> None:
    """Same columns in the same order, same multiset of rows."""
    con = duck(folder)
    result = con.execute(sql)
    names = [d[0] for d in result.description]
    expected = rows_of(result.fetchall())
    assert df.columns == names, (df.columns, names)
    got = rows_of(df.collect())
    assert len(got) == len(expected), (len(got), len(expected))
    if got != expected:
        missing = [r for r in expected if r not in got][:3]
        extra = [r for r in got if r not in expected][:3]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")
