"""Compare a Spark result with SQL run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os
import re
from collections import Counter

import duckdb


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]


def assert_same_rows(spark_rows: list[tuple], sql_rows: list[tuple], label: str = "") -> None:
    a, b = Counter(spark_rows), Counter(sql_rows)
    if a != b:
        only_spark = list((a - b).elements())[:5]
        only_sql = list((b - a).elements())[:5]
        raise AssertionError(
            f"{label}: {len(spark_rows)} spark rows vs {len(sql_rows)} sql rows; "
            f"only in spark {only_spark}; only in sql {only_sql}")


def exchanges(df) -> list[str]:
    """The physical plan of a DataFrame, top down, cut at its shuffles."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.split(r" Exchange ", plan.split("== Initial Plan ==")[-1])
