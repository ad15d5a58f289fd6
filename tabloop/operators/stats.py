"""Statistics from sufficient statistics: least squares per group, F-scores,
ANOVA and bootstrap helpers.

Spark computes centred cross products per group in one aggregation; each group's
small p x p system is then solved inside a grouped pandas task, so nothing
sized by rows (or by the number of groups) passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloop.operators.group_join import join_groups


def group_moments(df: DataFrame, y: str, xs: list[str], by: list[str]) -> DataFrame:
    """Per group: n, means, and centred sums of products of y and xs (two passes:
    means, then centred products, which keeps large offsets from cancelling)."""
    cols = [y, *xs]
    clean = df.select(*by, *[F.col(c).cast("double").alias(c) for c in cols]).dropna(subset=cols)
    means = clean.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), *[F.avg(c).alias(f"_m_{c}") for c in cols])
    centred = join_groups(clean, means, by)
    centred = centred.select(*by, "_n", *[f"_m_{c}" for c in cols],
                             *[(F.col(c) - F.col(f"_m_{c}")).alias(c) for c in cols])
    prods = [F.sum(F.col(a) * F.col(b)).alias(f"_s_{a}__{b}") for i, a in enumerate(cols) for b in cols[i:]]
    return centred.groupBy(*by, "_n", *[f"_m_{c}" for c in cols]).agg(*prods)


def ols_by_group(df: DataFrame, y: str, xs: list[str], by: list[str]) -> DataFrame:
    """Least squares with intercept of ``y`` on ``xs`` per group.

    Returns by, n, intercept, coef_<x>, sse (residual sum of squares),
    sst (total sum of squares) and mean_y.
    """
    if not by:
        return ols_by_group(df.withColumn("_all", F.lit(0)), y, xs, ["_all"]).drop("_all")
    mom = group_moments(df, y, xs, by)
    fields = [mom.schema[b] for b in by] + [
        T.StructField("n", T.LongType()), T.StructField("intercept", T.DoubleType()),
        *[T.StructField(f"coef_{x}", T.DoubleType()) for x in xs],
        T.StructField("sse", T.DoubleType()), T.StructField("sst", T.DoubleType()),
        T.StructField("mean_y", T.DoubleType())]
    schema = T.StructType(fields)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, r in pdf.iterrows():
            def s(a, b):
                key = f"_s_{a}__{b}" if f"_s_{a}__{b}" in r else f"_s_{b}__{a}"
                return r[key]
            sxx = np.array([[s(a, b) for b in xs] for a in xs])
            sxy = np.array([s(a, y) for a in xs])
            beta, *_ = np.linalg.lstsq(sxx, sxy, rcond=None)
            syy = s(y, y)
            sse = max(syy - float(beta @ sxy), 0.0)
            icpt = r[f"_m_{y}"] - float(sum(beta[i] * r[f"_m_{x}"] for i, x in enumerate(xs)))
            out.append([*[r[b] for b in by], int(r["_n"]), icpt, *[float(v) for v in beta], sse, syy,
                        r[f"_m_{y}"]])
        return pd.DataFrame(out, columns=[f.name for f in fields])

    return mom.groupBy(*by).applyInPandas(solve, schema)


def predict_linear(df: DataFrame, coefs: DataFrame, xs: list[str], by: list[str], name: str = "prediction") -> DataFrame:
    """Apply per-group coefficients from ``ols_by_group`` to the rows of ``df``."""
    c = coefs.select(*by, "intercept", *[f"coef_{x}" for x in xs])
    pred = F.col("intercept")
    for x in xs:
        pred = pred + F.col(f"coef_{x}") * F.col(x)
    if not by:
        # one coefficient row: a scalar per coefficient
        return df.withColumn(name, _scalar_prediction(c, xs))
    return join_groups(df, c, by).withColumn(name, pred).drop("intercept", *[f"coef_{x}" for x in xs])


def _scalar_prediction(coefs: DataFrame, xs: list[str]) -> Column:
    pred = coefs.select("intercept").scalar()
    for x in xs:
        pred = pred + coefs.select(f"coef_{x}").scalar() * F.col(x)
    return pred


def f_regression(df: DataFrame, target: str, features: list[str], by: list[str]) -> DataFrame:
    """Univariate regression F-score r^2 / (1 - r^2) x (n - 2) of each feature per group, long form."""
    from tabloop.operators.profile import safe_corr
    row = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"),
                              *[safe_corr(f, target).alias(f"_r{i}") for i, f in enumerate(features)])
    entries = []
    for i, f in enumerate(features):
        r2 = F.pow(F.col(f"_r{i}"), 2)
        entries.append(F.struct(F.lit(f).alias("feature"),
                                (F.try_divide(r2, 1 - r2) * (F.col("_n") - 2)).alias("f_score")))
    return row.select(*by, F.inline(F.array(*entries)))


def anova_f(df: DataFrame, label: str, values: list[Column], names: list) -> DataFrame:
    """One-way ANOVA F-score of each value column against the class label.

    Per class sums and sums of squares come from one aggregation; the between
    and within sums of squares follow from them. Values count from their
    minimum, so a constant column has exactly no variance and a null score.
    """
    lows = df.agg(*[F.min(v).alias(f"m{i}") for i, v in enumerate(values)]).first()
    values = [v - F.lit(low) for v, low in zip(values, lows)]
    per_class = df.groupBy(label).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(v).alias(f"_s{i}") for i, v in enumerate(values)],
        *[F.sum(v * v).alias(f"_q{i}") for i, v in enumerate(values)])
    tot = per_class.agg(
        F.sum("_n").alias("n"), F.count(F.lit(1)).alias("k"),
        *[F.sum(f"_s{i}").alias(f"s{i}") for i in range(len(values))],
        *[F.sum(f"_q{i}").alias(f"q{i}") for i in range(len(values))],
        *[F.sum(F.col(f"_s{i}") * F.col(f"_s{i}") / F.col("_n")).alias(f"c{i}") for i in range(len(values))])
    entries = []
    for i, name in enumerate(names):
        ssb = F.col(f"c{i}") - F.col(f"s{i}") * F.col(f"s{i}") / F.col("n")
        ssw = F.col(f"q{i}") - F.col(f"c{i}")
        f = F.try_divide(ssb / (F.col("k") - 1), ssw / (F.col("n") - F.col("k")))
        entries.append(F.struct(F.lit(name).alias("name"), f.alias("f_score")))
    return tot.select(F.inline(F.array(*entries)))


# cumulative probabilities of Poisson(1) for k = 0..12
_POISSON1_CDF = [sum(math.exp(-1) / math.factorial(i) for i in range(k + 1)) for k in range(13)]


def cross_products(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Sums of products of all pairs of columns, added up per partition; the result has one cell per pair."""
    width = len(cols)

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for part in parts:
            values = part.to_numpy(float)
            total += values.T @ values
        yield pd.DataFrame({"cell": range(width * width), "value": total.ravel()})

    found = np.zeros(width * width)
    for cell, value in df.select(*cols).dropna().mapInPandas(add, "cell int, value double").groupBy("cell").agg(F.sum("value")).collect():
        found[cell] = value
    return found.reshape(width, width)


def inflation_without_intercept(products: np.ndarray, tolerance: float = 1e-10) -> list[float | None]:
    """Sum of squares of each column over what the others leave of it, fitted without intercept.

    None for a column of zeros and for one that the others reproduce.
    """
    scale = np.sqrt(np.where(np.diag(products) > 0, np.diag(products), 1.0))
    unit, found = products / np.outer(scale, scale), []
    for at in range(len(unit)):
        others = np.arange(len(unit)) != at
        fitted = np.linalg.lstsq(unit[np.ix_(others, others)], unit[others, at], rcond=None)[0]
        left = unit[at, at] - unit[others, at] @ fitted
        found.append(None if left <= tolerance else float(unit[at, at] / left))
    return found


def uniform_hash(seed: int, *cols: Column) -> Column:
    """A reproducible uniform number in [0, 1) from a seed and columns."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / float(1 << 53)


def poisson1_weights(draws: np.ndarray, replicates: int) -> np.ndarray:
    """A matrix of Poisson(1) variates, one line per 64-bit draw, which alone decides the line."""
    x = draws.astype(np.uint64)[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):  # the mixing steps of SplitMix64
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    uniform = ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)
    return np.searchsorted(_POISSON1_CDF, uniform, side="right").astype(float)
