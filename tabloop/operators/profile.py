"""Profiling operators: column catalogues, missing values, frequencies,
descriptive statistics, box plots, histograms, density grids and kernel densities.

Everything is a grouped aggregate that Spark combines map-side; results are
sized by groups x columns x bins, never by rows.
"""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabloop.operators.group_join import join_groups
from tabloop.operators.quantiles import quantiles
from tabloop.operators.vector_sums import vector_sums


def _long(df: DataFrame, cols: list[str], by: list[str], name: str = "column_name",
          value: str = "value") -> DataFrame:
    """Wide to long over ``cols`` (cast to double), keeping the ``by`` keys."""
    return df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols]) \
        .unpivot(by, cols, name, value) if by else \
        df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, name, value)


def column_profile(df: DataFrame, table_name: str, types: dict[str, str] | None = None) -> DataFrame:
    """One row per column: type name, table rows, non-null and exact distinct counts.

    Each column is read and counted by itself, so a task holds values of one column, not rows as wide as the table.
    """
    types = types or {f.name: f.dataType.simpleString() for f in df.schema.fields}

    def figures(name: str) -> DataFrame:
        values = df.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        return values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                          F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("non_null"),
                          F.count("value").alias("distinct_values")) \
            .select(F.lit(table_name).alias("table_name"), F.lit(name).alias("column_name"), F.lit(types[name]).alias("data_type"),
                    "rows", "non_null", "distinct_values")

    return reduce(DataFrame.unionByName, map(figures, df.columns))


def missing_report(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Null count and share for every column (per group of ``by``), one pass."""
    by = by or []
    cols = [c for c in df.columns if c not in by]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"_m{i}") for i, c in enumerate(cols)]
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("missing"),
                        F.try_divide(F.col(f"_m{i}"), F.col("_rows")).alias("missing_share"))
               for i, c in enumerate(cols)]
    return df.groupBy(*by).agg(*aggs).select(*by, F.inline(F.array(*entries)))


def sparse_columns(df: DataFrame, cols: list[str], max_missing: float = 0.4) -> DataFrame:
    """Missing share of each column and whether it stays under ``max_missing``."""
    rep = missing_report(df.select(*cols))
    return rep.select("column_name", "missing_share",
                      (F.col("missing_share") <= max_missing).alias("kept"))


def co_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Null patterns over ``cols`` ('1' = null) with their row counts."""
    pattern = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in cols])
    return df.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)).alias("rows")) \
        .withColumn("all_missing", F.col("pattern") == F.lit("1" * len(cols)))


def top_values(df: DataFrame, col: str, k: int = 5, other: str = "other") -> DataFrame:
    """Frequencies of the ``k`` most frequent values (ties by the smaller value),
    the rest summed as ``other`` and nulls as their own bucket, with shares."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.filter(F.col(col).isNotNull()).orderBy(F.desc("rows"), F.asc(col)).limit(k) \
        .select(F.col(col).alias("_top"))
    labelled = counts.join(F.broadcast(top), counts[col] == top["_top"], "left").select(
        F.when(F.col(col).isNull(), F.lit(None).cast("string"))
         .when(F.col("_top").isNotNull(), F.col(col).cast("string"))
         .otherwise(F.lit(other)).alias("value"), "rows")
    total = df.select(F.count(F.lit(1))).scalar()
    return labelled.groupBy("value").agg(F.sum("rows").cast("bigint").alias("rows")) \
        .withColumn("share", F.col("rows") / total)


def describe(df: DataFrame, cols: list[str], by: list[str] | None = None,
             percentiles: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated percentiles and max per column (and group)."""
    by = by or []
    long = _long(df, cols, by)
    agg = long.groupBy(*by, "column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    names = [f"p{int(round(p * 100))}" for p in percentiles]
    q = quantiles(long, "value", list(percentiles), [*by, "column_name"])
    return agg.join(q, [*by, "column_name"], "left").select(
        *by, "column_name", "count", "mean", "std", "min",
        *[F.col(f"q{i}").alias(n) for i, n in enumerate(names)], "max")


def box_stats(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Quartiles, IQR, 1.5 x IQR fences and the count of values outside them."""
    by = by or []
    long = _long(df, cols, by)
    q = quantiles(long, "value", [0.25, 0.5, 0.75], [*by, "column_name"]) \
        .select(*by, "column_name", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3"))
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")) \
        .withColumn("lower_fence", F.col("q1") - 1.5 * F.col("iqr")) \
        .withColumn("upper_fence", F.col("q3") + 1.5 * F.col("iqr"))
    outside = join_groups(long, q.select(*by, "column_name", "lower_fence", "upper_fence"), [*by, "column_name"]) \
        .groupBy(*by, "column_name").agg(F.count_if(
            (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))).alias("outliers"))
    return q.join(outside, [*by, "column_name"], "left") \
        .withColumn("outliers", F.coalesce("outliers", F.lit(0)).cast("bigint"))


def equal_width_bin(value: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin 0 .. bins-1 of an equal-width split of [lo, hi], the last bin closed;
    every value is in bin 0 when lo = hi."""
    width = (hi - lo) / bins
    raw = F.floor((value - lo) / width).cast("int")
    return F.when(value.isNull(), None).when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))


def histogram(df: DataFrame, col: str, bins: int, by: list[str] | None = None) -> DataFrame:
    """Equal-width histogram from each group's least to greatest value, empty bins included."""
    by = by or []
    vals = df.select(*by, F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    rng = vals.groupBy(*by).agg(F.min("v").alias("_lo"), F.max("v").alias("_hi"))
    counts = join_groups(vals, rng, by) if by else vals.withColumns({"_lo": rng.select("_lo").scalar(),
                                                             "_hi": rng.select("_hi").scalar()})
    counts = counts.groupBy(*by, equal_width_bin(F.col("v"), F.col("_lo"), F.col("_hi"), bins).alias("bin")) \
        .agg(F.count(F.lit(1)).alias("rows"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    grid = rng.select(*by, "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")) \
        .select(*by, "bin", (F.col("_lo") + F.col("bin") * width).alias("lo"),
                (F.col("_lo") + (F.col("bin") + 1) * width).alias("hi"))
    return grid.join(counts, [*by, "bin"], "left") \
        .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("bigint"))


def density_grid(df: DataFrame, x: str, y: str, bins: int, by: list[str] | None = None,
                 names: tuple[str, str] | None = None) -> DataFrame:
    """Counts on a bins x bins grid of equal-width cells per group; empty cells are absent."""
    by = by or []
    bx, byy = names or (f"bin_{x}", f"bin_{y}")
    vals = df.select(*by, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y")) \
        .filter(F.col("_x").isNotNull() & F.col("_y").isNotNull())
    rng = vals.groupBy(*by).agg(F.min("_x").alias("_x0"), F.max("_x").alias("_x1"),
                                F.min("_y").alias("_y0"), F.max("_y").alias("_y1"))
    j = join_groups(vals, rng, by) if by else vals.withColumns(
        {c: rng.select(c).scalar() for c in ("_x0", "_x1", "_y0", "_y1")})
    return j.groupBy(*by, equal_width_bin(F.col("_x"), F.col("_x0"), F.col("_x1"), bins).alias(bx),
                     equal_width_bin(F.col("_y"), F.col("_y0"), F.col("_y1"), bins).alias(byy)) \
        .agg(F.count(F.lit(1)).alias("rows"))


def kde(df: DataFrame, col: str, by: list[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on a shared grid of ``points`` values
    from the overall least to greatest value; Scott's bandwidth sigma * n^(-1/5).

    Groups whose values don't differ have no bandwidth and a null density.
    """
    vals = df.select(*by, F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    lo, hi = vals.agg(F.min("v"), F.max("v")).first()
    grid = np.linspace(lo or 0.0, hi or 0.0, points)
    spread = F.nullif(F.stddev_samp("v"), F.lit(0.0))
    widths = vals.groupBy(*by).agg((spread * F.pow(F.count(F.lit(1)), -0.2)).alias("_h"), F.count(F.lit(1)).alias("_n"))

    def kernels(rows: pd.DataFrame) -> np.ndarray:
        h = rows["_h"].to_numpy(float)[:, None]
        return np.exp(-((grid - rows["v"].to_numpy()[:, None]) / h) ** 2 / 2) / (h * rows["_n"].to_numpy()[:, None] * math.sqrt(2 * math.pi))

    return vector_sums(join_groups(vals, widths, by), by, kernels).select(
        *by, F.col("position").alias("point"), (F.lit(lo) + F.col("position") * F.lit((hi or 0.0) - (lo or 0.0)) / (points - 1)).alias("x"),
        F.when(~F.isnan("total"), F.col("total")).alias("density"))


def safe_corr(a: str, b: str) -> Column:
    """Pearson r over rows where both values are present; null when either side is constant."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
    return F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))


def correlation_long(df: DataFrame, cols: list[str], by: list[str] | None = None) -> DataFrame:
    """Pearson r for every ordered pair of distinct columns, per group, in one pass.

    Each pair uses the rows where both values are present.
    """
    by = by or []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    agg = df.groupBy(*by).agg(*[safe_corr(a, b).alias(f"_r{i}") for i, (a, b) in enumerate(pairs)])
    entries = []
    for i, (a, b) in enumerate(pairs):
        entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"_r{i}").alias("r")))
        entries.append(F.struct(F.lit(b).alias("col_a"), F.lit(a).alias("col_b"), F.col(f"_r{i}").alias("r")))
    return agg.select(*by, F.inline(F.array(*entries)))


def strength_label(r: Column) -> Column:
    """'very weak' below 0.2 in magnitude, then weak, moderate, strong, very strong at 0.4, 0.6, 0.8."""
    a = F.abs(r)
    return F.when(a < 0.2, "very weak").when(a < 0.4, "weak").when(a < 0.6, "moderate") \
        .when(a < 0.8, "strong").when(a.isNotNull(), "very strong")


def row_totals(cols: list[str]) -> tuple[Column, Column]:
    """Sum of the non-null values across ``cols`` (0 if none) and their count."""
    total = reduce(lambda a, b: a + b, [F.coalesce(F.col(c), F.lit(0.0)) for c in cols])
    count = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in cols])
    return total, count



def target_correlations(df: DataFrame, target: str, cols: list[str], min_abs: float = 0.0) -> DataFrame:
    """Pearson r of each column with the target, text columns coded by sorted
    level first, ranked by |r|, weak ones (|r| < ``min_abs``) dropped, with
    strength labels at 0.2, 0.4, 0.6 and 0.8."""
    from tabloop.functions.features import ordinal_encode
    text = [f.name for f in df.schema.fields if f.name in cols and f.dataType.simpleString() == "string"]
    coded, _ = ordinal_encode(df, text) if text else (df, {})
    names = [f"{c}_code" if c in text else c for c in cols]
    row = coded.agg(*[safe_corr(n, target).alias(f"_r{i}") for i, n in enumerate(names)])
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"_r{i}").alias("r")) for i, c in enumerate(cols)]
    out = row.select(F.inline(F.array(*entries))).filter(F.abs("r") >= min_abs)
    return out.withColumn("strength", strength_label(F.col("r"))).orderBy(F.desc(F.abs("r")), "feature")
