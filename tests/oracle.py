"""Comparing a Spark result with DuckDB reference SQL as multisets of rows."""

import collections
import decimal
import math

import duckdb

INPUT_TABLES = ("trips_2024_01", "trips_2024_02", "trips_2024_03", "zone_lookup")


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    return v


def rows_of(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str):
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, collections.Counter(tuple(_norm(x) for x in r) for r in res.fetchall())


def assert_same(df, con, sql: str):
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    missing = list((expected - got).elements())[:5]
    extra = list((got - expected).elements())[:5]
    assert got == expected, f"missing {missing} extra {extra}"
