"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime
import decimal
import os

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{folder}/{f}'")
    return con


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows(seq):
    return sorted((tuple(_norm(x) for x in r) for r in seq), key=_key)


def assert_same(spark_df, con, sql):
    got, want = rows(spark_df.collect()), rows(con.sql(sql).fetchall())
    if got != want:
        extra, missing = set(got) - set(want), set(want) - set(got)
        raise AssertionError(f"{len(got)} vs {len(want)} rows; spark-only {sorted(extra, key=_key)[:3]}; "
                             f"sql-only {sorted(missing, key=_key)[:3]}")
