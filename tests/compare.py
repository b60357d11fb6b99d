"""Helpers to compare a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("logger_lines", "stations", "calibrations", "measures", "report_requests", "crew_requests")


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t)}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (list, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    return v


def rows_of(df: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in df[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
        except (TypeError, ValueError):
            return False
    return a == b


def compare(spark_df: pd.DataFrame, sql_df: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Differences between two results as readable lines (empty when equal as multisets)."""
    problems = []
    cols = list(spark_df.columns)
    if [c.lower() for c in cols] != [c.lower() for c in sql_df.columns]:
        return [f"columns differ: {cols} vs {list(sql_df.columns)}"]
    sql_df = sql_df.set_axis(cols, axis=1)
    a = sorted(rows_of(spark_df, cols), key=_key)
    b = sorted(rows_of(sql_df, cols), key=_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} vs {len(b)}")
    for ra, rb in zip(a, b):
        if not all(_close(x, y, rel) for x, y in zip(ra, rb)):
            problems.append(f"first differing row:\n  spark {ra}\n  sql   {rb}")
            break
    return problems
