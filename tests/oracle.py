"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import duckdb

TABLES = ["posts", "archive_lines", "lexicon", "search_requests", "documents", "conversations"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in records)


def compare(spark_df, con, sql: str) -> tuple[Counter, Counter]:
    """(spark rows, duckdb rows) as multisets of tuples in Spark's column order."""
    got = rows_of(tuple(r) for r in spark_df.collect())
    rel = con.sql(sql)
    cols = spark_df.columns
    want = rows_of(rel.select(*[f'"{c}"' for c in cols]).fetchall())
    return got, want
