"""Sums of long vectors that are computed from rows, without a table row per vector entry."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_AT_ONCE = 2048


def vector_sums(df: DataFrame, by: list[str], vectors: Callable[[pd.DataFrame], np.ndarray]) -> DataFrame:
    """(by..., position, total): per group and place in the vector, the sum over the group's rows.

    ``vectors`` makes a matrix with one line per row. It is summed up per group within each batch, so only these sums
    are shuffled.
    """
    def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), ROWS_AT_ONCE):
                rows = frame.iloc[start:start + ROWS_AT_ONCE]
                group = rows.groupby(by, dropna=False).ngroup().to_numpy()
                order = np.argsort(group, kind="stable")
                first = np.flatnonzero(np.diff(group[order], prepend=-1))
                sums = np.add.reduceat(vectors(rows)[order], first, axis=0)
                found = rows[by].iloc[order[first]].loc[lambda keys: keys.index.repeat(sums.shape[1])]
                yield found.assign(position=np.tile(np.arange(sums.shape[1]), len(first)), total=sums.ravel())

    schema = T.StructType([*(df.schema[key] for key in by), T.StructField("position", T.IntegerType()), T.StructField("total", T.DoubleType())])
    return df.mapInPandas(add_up, schema).groupBy(*by, "position").agg(F.sum("total").alias("total"))
