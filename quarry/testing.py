"""Helpers to compare a query's result with reference SQL run in DuckDB over
the same parquet tables (used by the test-suite)."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal


def duckdb_views(data_dir: str):
    """A DuckDB connection with one view per parquet table in ``data_dir``."""
    import duckdb
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = float(f"{round(v, places):.10g}")
        return 0.0 if r == 0 else r
    if isinstance(v, Decimal):
        return _norm(float(v), places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x, places)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "asDict"):
        return _norm(tuple(v), places)
    return v


def normalize_rows(rows, places: int = 6):
    return sorted((tuple(_norm(x, places) for x in r) for r in rows), key=repr)


def compare(spark_df, con, sql: str, places: int = 6):
    """Return (ok, message). Compares column names, row count and values
    order-insensitively, with doubles rounded to ``places``."""
    got_cols = spark_df.columns
    got = normalize_rows([tuple(r) for r in spark_df.collect()], places)
    res = con.execute(sql)
    want_cols = [d[0] for d in res.description]
    want = normalize_rows(res.fetchall(), places)
    if [c.lower() for c in got_cols] != [c.lower() for c in want_cols]:
        return False, f"columns differ: {got_cols} vs {want_cols}"
    if len(got) != len(want):
        return False, f"row count {len(got)} vs {len(want)}"
    for a, b in zip(got, want):
        if a != b:
            return False, f"first difference: {a} vs {b}"
    return True, f"{len(got)} rows match"
