"""String similarity: the longest-common-subsequence ratio, 200 * L / (len a + len b)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def lcs_length(a: str, b: str) -> int:
    """Length of the longest common subsequence of characters (dynamic programme, one row kept)."""
    if len(a) < len(b):
        a, b = b, a
    prev = [0] * (len(b) + 1)
    for ca in a:
        cur = [0]
        for j, cb in enumerate(b, start=1):
            cur.append(prev[j - 1] + 1 if ca == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def lcs_ratio_py(a: str, b: str) -> float:
    total = len(a) + len(b)
    return 100.0 if total == 0 else 200.0 * lcs_length(a, b) / total


def _ratio_batch(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([None if x is None or y is None else lcs_ratio_py(x, y) for x, y in zip(a, b)], dtype="float64")


def lcs_ratio(a: Column, b: Column) -> Column:
    """The ratio as a column, computed in Arrow batches."""
    return F.pandas_udf(_ratio_batch, "double")(a, b)


def max_length_for_ratio(min_ratio: float) -> float:
    """A ratio of at least ``min_ratio`` needs the longer string to be at most this times the shorter."""
    return (200.0 - min_ratio) / min_ratio
