"""Run DuckDB statements over a folder of Parquet tables and compare results with Spark's."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_result(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, (np.floating,)):
        return None if np.isnan(value) else float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, np.ndarray):
        return [_normal(v) for v in value.tolist()]
    if isinstance(value, (list, tuple)):
        return [_normal(v) for v in value]
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if value is pd.NaT:
        return None
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime.combine(value, dt.time())
    if isinstance(value, dict):
        return {k: _normal(v) for k, v in value.items()}
    return value


def _close(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:26] == str(b)[:26] or a == b
    return a == b


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def compare(spark_pdf: pd.DataFrame, duck_pdf: pd.DataFrame, keys: list[str], rel: float = 1e-6, abs_tol: float = 1e-9) -> list[str]:
    """Differences between two results matched on ``keys``; empty when they agree."""
    problems = []
    cols = list(spark_pdf.columns)
    missing = [c for c in cols if c not in duck_pdf.columns]
    if missing:
        return [f"statement lacks columns {missing}"]
    left = {tuple(r[: len(keys)]): r for r in rows_of(spark_pdf, keys + [c for c in cols if c not in keys])}
    right = {tuple(r[: len(keys)]): r for r in rows_of(duck_pdf, keys + [c for c in cols if c not in keys])}
    if len(left) != len(spark_pdf):
        problems.append(f"spark keys not unique: {len(left)} keys for {len(spark_pdf)} rows")
    if len(right) != len(duck_pdf):
        problems.append(f"statement keys not unique: {len(right)} keys for {len(duck_pdf)} rows")
    only_left = set(left) - set(right)
    only_right = set(right) - set(left)
    if only_left:
        problems.append(f"{len(only_left)} rows only in spark, e.g. {sorted(only_left, key=str)[:3]}")
    if only_right:
        problems.append(f"{len(only_right)} rows only in statement, e.g. {sorted(only_right, key=str)[:3]}")
    names = keys + [c for c in cols if c not in keys]
    bad = 0
    for k in set(left) & set(right):
        a, b = left[k], right[k]
        for name, x, y in zip(names, a, b):
            if not _close(x, y, rel, abs_tol):
                bad += 1
                if bad <= 5:
                    problems.append(f"{k} {name}: spark {x!r} statement {y!r}")
    if bad > 5:
        problems.append(f"... {bad} differing values in all")
    return problems
