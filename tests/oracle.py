"""Helpers that compare a Spark result with a DuckDB answer row by row."""

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["user_events", "imported_events", "growth_snapshot", "orders", "events"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def duck_rows(data_dir: str, sql: str) -> tuple[Counter, list[str]]:
    rel = duck(data_dir).sql(sql)
    return Counter(tuple(_norm(x) for x in r) for r in rel.fetchall()), list(rel.columns)


def assert_same(df, data_dir: str, sql: str):
    got = spark_rows(df)
    want, cols = duck_rows(data_dir, sql)
    assert df.columns == cols, (df.columns, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
