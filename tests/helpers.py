"""Shared test helpers: data folders, DuckDB views and frame comparison."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per parquet table of ``data_dir``."""
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _sortkey(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((x is None, str(x) if not isinstance(x, (int, float)) else "",
                                             x if isinstance(x, (int, float)) else 0) for x in r))


def _close(a, b, rtol, atol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) and isinstance(b, float) and (math.isinf(a) or math.isinf(b)):
            return a == b
        return abs(a - b) <= atol + rtol * max(abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:19] == str(b)[:19]
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-7, atol: float = 1e-9) -> None:
    """Order-insensitive comparison of two frames with the same columns."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    cols = list(got.columns)
    g, w = rows_of(got, cols), rows_of(want, cols)
    bad = [(x, y) for x, y in zip(g, w) if not all(_close(a, b, rtol, atol) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def spark_pandas(df) -> pd.DataFrame:
    """Collect a small Spark result as pandas without Arrow's timestamp conversions."""
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns)


def duck_pandas(con, sql: str) -> pd.DataFrame:
    rel = con.sql(sql)
    rows = rel.fetchall()
    return pd.DataFrame(rows, columns=rel.columns)
