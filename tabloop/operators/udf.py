"""Hooks for a user's own Python logic, on the vectorised paths.

Prefer built-in column expressions; these wrap Python functions in Arrow-batched
pandas UDFs and grouped pandas tasks, never row-at-a-time UDFs.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_column(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series], dtype: str,
               out: str | None = None) -> DataFrame:
    """Apply ``fn`` to batches of one column (pandas Series in, Series out)."""
    udf = F.pandas_udf(fn, dtype)
    return df.withColumn(out or col, udf(F.col(col)))


def map_rows(df: DataFrame, cols: list[str], fn: Callable[..., pd.Series], dtype: str, out: str) -> DataFrame:
    """Apply ``fn`` to batches of several columns (one Series each)."""
    udf = F.pandas_udf(fn, dtype)
    return df.withColumn(out, udf(*[F.col(c) for c in cols]))


def apply_groups(df: DataFrame, by: list[str], fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """A custom per-group computation: each group arrives as one pandas frame.
    Use only for groups of bounded size; sums, counts and the like are plain
    aggregates."""
    return df.groupBy(*by).applyInPandas(fn, schema)
