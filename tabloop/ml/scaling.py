"""Column scaling with fitted statistics: standard (population standard
deviation), robust (exact median and IQR) and min-max with clipping; the
inverse maps predictions of a scaled target back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.operators.quantiles import quantiles


def fit_scaler(df: DataFrame, cols: list[str], method: str = "standard") -> dict[str, tuple[float, float]]:
    """(centre, spread) per column, from one aggregation (or the exact quantiles)."""
    if method == "standard":
        row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                     *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        return {c: (row[f"m{i}"], row[f"s{i}"] or 1.0) for i, c in enumerate(cols)}
    if method == "minmax":
        row = df.agg(*[F.min(c).alias(f"a{i}") for i, c in enumerate(cols)],
                     *[F.max(c).alias(f"b{i}") for i, c in enumerate(cols)]).first()
        return {c: (row[f"a{i}"], (row[f"b{i}"] - row[f"a{i}"]) or 0.0) for i, c in enumerate(cols)}
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "_c", "_v")
    q = {r["_c"]: (r.q0, r.q1, r.q2) for r in quantiles(long, "_v", [0.25, 0.5, 0.75], ["_c"]).collect()}
    return {c: (q[c][1], (q[c][2] - q[c][0]) or 1.0) for c in cols}


def apply_scaler(df: DataFrame, stats: dict[str, tuple[float, float]], method: str = "standard",
                 clip: bool = True) -> DataFrame:
    out = {}
    for c, (centre, spread) in stats.items():
        if method == "minmax":
            v = F.lit(0.0) if not spread else (F.col(c) - centre) / spread
            out[c] = F.least(F.greatest(v, F.lit(0.0)), F.lit(1.0)) if clip else v
        else:
            out[c] = (F.col(c) - centre) / spread
    return df.withColumns(out)


def invert_scaler(df: DataFrame, col: str, stats: tuple[float, float], method: str = "standard") -> DataFrame:
    """Map a scaled column (e.g. a prediction of a scaled target) back to its units."""
    centre, spread = stats
    return df.withColumn(col, F.col(col) * spread + centre)
