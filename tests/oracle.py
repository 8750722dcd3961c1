"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["recipes", "deployments", "step_settings", "status_snapshots", "kv_log", "yaml_files", "resource_dumps",
          "log_lines", "scrape_targets", "metric_samples", "agent_health", "action_results", "task_attempts"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        if v and all(isinstance(x, tuple) and len(x) == 2 for x in v):
            return tuple(sorted((str(k), norm(x)) for k, x in v))
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df, columns):
    return Counter(tuple(norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def sql_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in cur.fetchall())


def diff(df, con, sql, limit: int = 5) -> str:
    """'' when equal, else a short description of the rows that differ."""
    cols = df.columns
    a, b = spark_rows(df, cols), sql_rows(con, sql, cols)
    if a == b:
        return ""
    only_a, only_b = a - b, b - a
    lines = [f"spark {sum(a.values())} rows, sql {sum(b.values())} rows; columns {cols}"]
    lines += [f"  spark only: {r}" for r in list(only_a)[:limit]]
    lines += [f"  sql only:   {r}" for r in list(only_b)[:limit]]
    return "\n".join(lines)
