"""Helpers for comparing Spark results with DuckDB and with expectations."""

from __future__ import annotations

import datetime
import decimal

import duckdb

from periodmart.plans.sql import reference_sql

FEED_TABLES = ("feed_files", "feed_lines", "load_runs")


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, list):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def oracle_rows(base: str, name: str) -> tuple[list[str], list[tuple]]:
    rel = duck(base).execute(reference_sql(name))
    cols = [d[0] for d in rel.description]
    return cols, sorted((tuple(norm(v) for v in r) for r in rel.fetchall()), key=_key)


def assert_same(df, cols, expected):
    assert df.columns == cols
    got = rows_of(df)
    missing = [r for r in expected if r not in got][:5]
    extra = [r for r in got if r not in expected][:5]
    assert got == expected, f"missing {missing} extra {extra}"
