"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb
import numpy as np
import pandas as pd

from flarewatch.sources.tables import TABLES


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, ndigits: int):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return round(float(v), ndigits) + 0.0
    if isinstance(v, Decimal):
        return round(float(v), ndigits) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return v
    if isinstance(v, dict):
        return tuple(_norm(x, ndigits) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x, ndigits) for x in v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, ndigits) for x in v)
    if v is pd.NaT:
        return None
    return v


def _sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def spark_rows(df, ndigits: int = 9):
    cols = df.columns
    return cols, [tuple(_norm(r[c], ndigits) for c in cols) for r in df.collect()]


def duck_rows(con, sql: str, ndigits: int = 9):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x, ndigits) for x in r) for r in cur.fetchall()]


def assert_same(spark_df, data_dir: str, sql: str, ndigits: int = 9, ordered: bool = False):
    """Equal as multisets of rows (or as sequences when ``ordered``), floats
    rounded to ``ndigits`` places; column names must match too."""
    scols, srows = spark_rows(spark_df, ndigits)
    dcols, drows = duck_rows(duck(data_dir), sql, ndigits)
    assert scols == dcols, (scols, dcols)
    if not ordered:
        srows = sorted(srows, key=_sort_key)
        drows = sorted(drows, key=_sort_key)
    assert len(srows) == len(drows), (len(srows), len(drows))
    for a, b in zip(srows, drows):
        assert a == b, (a, b)
