"""Exact, linearly interpolated quantiles per group at any group size.

Rows are first counted per group and value. Range-partitioned running sums of
these counts give every value its ranks, so a large group of mostly different
values is spread over many tasks, and each requested rank is read from the
value that covers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.operators.sequence import ordered_cumsum


def quantiles(df: DataFrame, col: str, probs: list[float], by: list[str] | None = None,
              weight: str | None = None) -> DataFrame:
    """Exact interpolated quantiles ``q0, q1, ...`` of ``col`` per group.

    Nulls are ignored; a group of nulls alone has null quantiles. With
    ``weight``, a row stands for that many equal rows.
    """
    by = by or []
    value = F.col(col).cast("double")
    counts = df.groupBy(*by, value.alias("_v")).agg(
        (F.sum(F.when(value.isNotNull(), F.col(weight)).otherwise(0)) if weight else F.count(value)).alias("_c"))
    ranked = ordered_cumsum(counts, [F.col("_v").asc()], ["_c"], by=by, total_suffix="_all")

    def at(rank: Column) -> Column:
        covered = (F.col("_c_cum") - F.col("_c") <= rank) & (rank < F.col("_c_cum"))
        return F.max(F.when(covered, F.col("_v")))

    found = []
    for i, p in enumerate(probs):
        place = (F.col("_c_all") - 1) * F.lit(float(p))
        low, high = at(F.floor(place)), at(F.ceil(place))
        found.append((low + F.max(place - F.floor(place)) * (high - low)).alias(f"q{i}"))
    return ranked.groupBy(*by).agg(*found)
