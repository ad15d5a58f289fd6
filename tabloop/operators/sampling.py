"""Seeded splits, folds and class balancing.

Draws are a seeded hash of the row key, so they repeat exactly across runs and
engines. Positions within a class come from ``ordered_cumsum`` (range-partitioned),
so a class holding a third of all rows is still ranked by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.operators.sequence import ordered_cumsum, seeded_hash


def _ranked(df: DataFrame, key: str, label: str | None, seed: int) -> DataFrame:
    rows = df.withColumns({"_h": seeded_hash(seed, key), "_one": F.lit(1)})
    ranked = ordered_cumsum(rows, [F.col("_h"), F.col(key)], ["_one"], by=[label] if label else [], total_suffix="_total")
    return ranked.withColumnsRenamed({"_one_cum": "_rank", "_one_total": "_size"}).drop("_one")


def stratified_split(df: DataFrame, key: str, label: str | None, test_size: float = 0.25, seed: int = 42,
                     name: str = "split", test: str = "holdout", train: str = "train") -> DataFrame:
    """Mark ceil(test_size x n_c) rows of each class (a null label is a class) as ``test``."""
    r = _ranked(df, key, label, seed)
    cut = F.ceil(F.col("_size") * test_size)
    return r.withColumn(name, F.when(F.col("_rank") <= cut, F.lit(test)).otherwise(F.lit(train))) \
        .drop("_h", "_rank", "_size")


def stratified_folds(df: DataFrame, key: str, label: str | None, k: int = 5, seed: int = 42,
                     name: str = "fold") -> DataFrame:
    """Fold 0..k-1 by position within the class, so fold sizes differ by at most one per class."""
    r = _ranked(df, key, label, seed)
    return r.withColumn(name, ((F.col("_rank") - 1) % k).cast("int")).drop("_h", "_rank", "_size")


def undersample(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """Keep m seeded rows of every class, m the smallest class size."""
    r = _ranked(df, key, label, seed)
    m = df.groupBy(label).count().select(F.min("count")).scalar()
    return r.filter(F.col("_rank") <= m).drop("_h", "_rank", "_size")


def class_weights(df: DataFrame, label: str) -> DataFrame:
    """Balanced weight n / (classes x n_v) per class and the negative-to-positive ratio."""
    counts = df.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    n = counts.select(F.sum("rows")).scalar()
    c = counts.select(F.count(F.lit(1))).scalar()
    n0 = counts.select(F.sum(F.when(F.col(label) == 0, F.col("rows")))).scalar()
    n1 = counts.select(F.sum(F.when(F.col(label) == 1, F.col("rows")))).scalar()
    return counts.select(label, "rows", (n / (c * F.col("rows"))).cast("double").alias("weight"),
                         F.try_divide(n0.cast("double"), n1.cast("double")).alias("neg_pos_ratio"))


def stratified_split_folds(df: DataFrame, key: str, label: str | None, test_size: float = 0.25, k: int = 5,
                           seed: int = 42, split: str = "split", fold: str = "fold") -> DataFrame:
    """A stratified holdout and stratified folds of the remaining rows from one
    seeded ranking: the first ceil(test_size x n_c) rows of each class are the
    holdout, the rest get folds 0..k-1 by position."""
    r = _ranked(df, key, label, seed)
    cut = F.ceil(F.col("_size") * test_size)
    return r.withColumn(split, F.when(F.col("_rank") <= cut, F.lit("holdout")).otherwise(F.lit("train"))) \
        .withColumn(fold, F.when(F.col("_rank") > cut, ((F.col("_rank") - cut - 1) % k).cast("int"))) \
        .drop("_h", "_rank", "_size")


def oversample(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """Repeat rows of the smaller classes up to the largest class size M: every
    row ceil-or-floor M / n_c times (the extra copy to the first rows by a
    seeded rank), so each class ends with exactly M rows."""
    r = _ranked(df, key, label, seed)
    m = df.groupBy(label).count().select(F.max("count")).scalar()
    base = F.floor(m / F.col("_size"))
    extra = F.when(F.col("_rank") <= m - base * F.col("_size"), 1).otherwise(0)
    copies = (base + extra).cast("int")
    return r.withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).drop("_h", "_rank", "_size")
