"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        f = float(v)
        return None if math.isnan(f) else f
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(spark_df, sql: str, data_dir: str, key: list[str], tol: float = 1e-6) -> int:
    """Assert equal rows (matched on ``key``) and columns; return the row count."""
    got = spark_df.toPandas()
    want = duck(sql, data_dir)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"rows: spark {len(got)} vs sql {len(want)}"
    g = {tuple(_norm(r[k]) for k in key): r for _, r in got.iterrows()}
    w = {tuple(_norm(r[k]) for k in key): r for _, r in want.iterrows()}
    assert len(g) == len(got), "duplicate keys in spark result"
    assert set(g) == set(w), f"key sets differ: {list(set(g) ^ set(w))[:5]}"
    bad = []
    for k, row in g.items():
        other = w[k]
        for c in got.columns:
            if not _close(_norm(row[c]), _norm(other[c]), tol):
                bad.append((k, c, row[c], other[c]))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:5]}"
    return len(got)
