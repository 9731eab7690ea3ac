"""Run SQL statements in DuckDB over Parquet tables and compare with a DataFrame."""

from __future__ import annotations

import math
import os

import duckdb

TABLE_NAMES = ["task_events", "app_runs", "event_log_lines", "landing_records", "run_history", "events"]


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if hasattr(v, "hour"):
        return v.isoformat(sep=" ")
    return v


def _sort_key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_sort_key)


def sql_rows(con, sql):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_sort_key)


def assert_same_rows(df, con, sql):
    got, want = spark_rows(df), sql_rows(con, sql)
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; "
            f"unexpected {[r for r in got if r not in ws][:3]}; missing {[r for r in want if r not in gs][:3]}"
        )
