"""Compare a DataFrame with the result of reference SQL run on an embedded engine."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = (
    "curve_points", "curves", "curve_feed", "series_payloads", "model_runs", "load_requests",
    "mapping_rules", "quality_rules", "dictionary_entries", "column_metadata", "orders",
    "point_revisions", "unit_rules",
)


def normalize(v):
    """A comparable form: floats rounded, NaN as text, instants as naive UTC, rows as tuples."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, Row):
        return tuple(normalize(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    return v


def engine(data_dir: str, tables=TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows(df: DataFrame, json_cols: tuple[str, ...] = ()) -> list[tuple]:
    idx = [df.columns.index(c) for c in json_cols]
    out = []
    for r in df.collect():
        vals = list(r)
        for i in idx:
            vals[i] = json.loads(vals[i]) if vals[i] is not None else None
        out.append(tuple(normalize(x) for x in vals))
    return out


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(normalize(x) for x in r) for r in cur.fetchall()]


def differences(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, limit: int = 5) -> list[str]:
    """Human-readable differences between the frame and the SQL result (empty if equal)."""
    names, expected = sql_rows(con, sql)
    problems = []
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        problems.append(f"columns differ: {df.columns} vs {names}")
    got = Counter(spark_rows(df))
    want = Counter(expected)
    extra = list((got - want).elements())
    missing = list((want - got).elements())
    if extra or missing:
        problems.append(f"{len(extra)} unexpected rows, e.g. {extra[:limit]}")
        problems.append(f"{len(missing)} missing rows, e.g. {missing[:limit]}")
    return problems
