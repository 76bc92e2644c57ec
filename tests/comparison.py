"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

SOURCE_TABLES = (
    "title_basics", "title_ratings", "name_basics", "title_principals", "title_akas",
    "delivery_lines",
)


def duck_connection(root: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with each delivered table registered as a view under its own name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        f = float(v)
        if math.isnan(f):
            return None
        return round(f, digits)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if v is pd.NaT:
        return None
    return v


def rows_of(records, columns, digits: int) -> Counter:
    return Counter(tuple(_norm(r[c], digits) for c in columns) for r in records)


def spark_rows(df, digits: int = 6) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols, digits)


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    cols = rel.columns
    data = rel.fetchall()
    return cols, rows_of([dict(zip(cols, r)) for r in data], cols, digits)


def diff(spark_df, con, sql: str, digits: int = 6) -> str | None:
    """None when both sides hold the same rows and columns, else a short description."""
    s_cols, s = spark_rows(spark_df, digits)
    d_cols, d = duck_rows(con, sql, digits)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: spark {s_cols} vs sql {d_cols}"
    if s == d:
        return None
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    return (
        f"rows differ: spark {sum(s.values())} vs sql {sum(d.values())}; "
        f"only in spark {only_s}; only in sql {only_d}"
    )
