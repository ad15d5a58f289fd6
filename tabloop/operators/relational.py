"""Joins, set operations and reshaping.

All joins are declared equi-joins, so Catalyst chooses broadcast or sort-merge
and adaptive execution splits skewed partitions; nothing here forces a strategy.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloop.operators.timeseries import period_start

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def join_star(fact: DataFrame, dims: list[tuple[DataFrame, list[str]]], where: Column | None = None) -> DataFrame:
    """Inner joins of a fact table with dimension tables on their keys, then a filter."""
    out = reduce(lambda acc, d: acc.join(d[0], d[1], "inner"), dims, fact)
    return out.filter(where) if where is not None else out


def merge_all(frames: list[DataFrame], on: list[str], how: str = "inner",
              suffixes: list[str] | None = None) -> DataFrame:
    """Fold n tables on one key; a column name already taken gets the frame's suffix."""
    suffixes = suffixes or [f"_{i}" for i in range(len(frames))]
    out = frames[0]
    for frame, suffix in zip(frames[1:], suffixes[1:]):
        clash = [c for c in frame.columns if c in out.columns and c not in on]
        out = out.join(frame.select(*[F.col(c).alias(c + suffix) if c in clash else F.col(c) for c in frame.columns]),
                       on, how)
    return out


def attach_features(base: DataFrame, frames: list[DataFrame], on: list[str]) -> DataFrame:
    """Left joins of per-entity feature tables onto an entity list."""
    return reduce(lambda acc, f: acc.join(f, on, "left"), frames, base)


def outer_merge(a: DataFrame, b: DataFrame, left_on: str, right_on: str, missing: int = -1) -> DataFrame:
    """Full outer join keeping both keys; ``missing`` marks the side without a match."""
    j = a.join(b, a[left_on] == b[right_on], "full")
    return j.withColumn(left_on, F.coalesce(a[left_on], F.lit(missing).cast(a.schema[left_on].dataType))) \
        .withColumn(right_on, F.coalesce(b[right_on], F.lit(missing).cast(b.schema[right_on].dataType)))


def keep_groups(df: DataFrame, by: list[str], min_rows: int | None = None, having: Column | None = None) -> DataFrame:
    """Rows whose group has at least ``min_rows`` rows and passes an aggregate test."""
    agg = df.groupBy(*by).agg(F.count(F.lit(1)).alias("_rows"), *([having.alias("_ok")] if having is not None else []))
    cond = F.lit(True)
    if min_rows is not None:
        cond = cond & (F.col("_rows") >= min_rows)
    if having is not None:
        cond = cond & F.col("_ok")
    return df.join(agg.filter(cond).select(*by), by, "left_semi")


def complement(df: DataFrame, taken: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Rows not in a sample: by key (anti join) or as whole rows with multiplicity."""
    return df.join(taken.select(*key), key, "left_anti") if key else df.exceptAll(taken)


def complete_keys(keys: DataFrame, df: DataFrame, on: list[str], fill: float = 0) -> DataFrame:
    """Every key gets a row; numeric gaps become ``fill``."""
    j = keys.select(*on).distinct().join(df, on, "left")
    return j.withColumns({f.name: F.coalesce(F.col(f.name), F.lit(fill).cast(f.dataType))
                          for f in df.schema.fields if f.name not in on and isinstance(f.dataType, NUMERIC)})


def stack(frames: list[DataFrame], tag: str | None = None, tags: list | None = None,
          common_numeric: bool = False) -> DataFrame:
    """Union by column name (missing columns null), or on the common numeric
    columns only; ``tag`` names a column holding each frame's tag."""
    if common_numeric:
        common = set.intersection(*[{f.name for f in fr.schema.fields if isinstance(f.dataType, NUMERIC)}
                                    for fr in frames])
        cols = [c for c in frames[0].columns if c in common]
        frames = [fr.select(*cols) for fr in frames]
    if tag:
        tags = tags if tags is not None else list(range(len(frames)))
        frames = [fr.withColumn(tag, F.lit(t)) for fr, t in zip(frames, tags)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def missing_levels(spark: SparkSession, df: DataFrame, col: str, lo: int, hi: int) -> DataFrame:
    """Integers in [lo, hi] that never occur in ``col``."""
    return spark.range(lo, hi + 1).withColumnRenamed("id", col) \
        .join(df.select(F.col(col).cast("long").alias(col)).distinct(), col, "left_anti")


# --------------------------------------------------------------------------- aggregation and reshaping

AGGS = {"count": F.count, "sum": F.sum, "mean": F.avg, "median": F.median, "min": F.min, "max": F.max,
        "nunique": F.count_distinct, "std": F.stddev_samp}


def group_stats(df: DataFrame, by: list[str], aggs: dict[str, tuple[str, str]]) -> DataFrame:
    """Named aggregates per group: {name: (function, column)}."""
    return df.groupBy(*by).agg(*[AGGS[fn](F.col(col)).alias(name) for name, (fn, col) in aggs.items()])


def pivot_table(df: DataFrame, index: list[str], columns: str, value: str, agg: str = "count",
                values: list | None = None, fill: float | None = None) -> DataFrame:
    """Two-way aggregate; list ``values`` to skip the job that discovers them."""
    g = df.groupBy(*index).pivot(columns, values) if values is not None else df.groupBy(*index).pivot(columns)
    out = g.agg(AGGS[agg](F.col(value)))
    return out.fillna(fill) if fill is not None else out


def crosstab(df: DataFrame, index: str, columns: list[str], prefix: str = "", values: list[str] | None = None) -> DataFrame:
    """Counts per entity and category combination, zero-filled, with flat names
    ``prefix + '_'.join(levels)``."""
    combo = F.concat_ws("_", *[F.col(c).cast("string") for c in columns])
    g = df.filter(F.expr(" and ".join(f"`{c}` is not null" for c in columns))).withColumn("_combo", combo)
    p = g.groupBy(index).pivot("_combo", values) if values is not None else g.groupBy(index).pivot("_combo")
    out = p.agg(F.count(F.lit(1))).fillna(0)
    return out.toDF(*[index] + [f"{prefix}{c}" for c in out.columns[1:]])


def melt(df: DataFrame, ids: list[str], cols: list[str], name: str = "variable", value: str = "value",
         positive_only: bool = False) -> DataFrame:
    """Wide to long; with ``positive_only`` only values above zero stay (usage flags)."""
    out = df.unpivot(ids, cols, name, value)
    return out.filter(F.col(value) > 0) if positive_only else out


def count_by_period(df: DataFrame, ts: str, unit: str = "month", name: str = "rows") -> DataFrame:
    """Row count per calendar period (year, quarter, month, week, day, hour)."""
    return df.groupBy(period_start(df, ts, unit).alias("period")).agg(F.count(F.lit(1)).alias(name))


def joined_counts(df: DataFrame, by: list[str], outcome: str) -> DataFrame:
    """Counts by factor and outcome, most frequent first."""
    return df.groupBy(*by, outcome).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), *by, outcome)


def group_mode(df: DataFrame, by: list[str], col: str, name: str | None = None) -> DataFrame:
    """Most frequent value per group, ties to the smallest."""
    return df.groupBy(*by).agg(F.mode(col, True).alias(name or f"{col}_mode"))


def nested_aggregate(df: DataFrame, inner: list[str], outer: list[str], inner_aggs: dict[str, Column],
                     outer_aggs: dict[str, Column]) -> DataFrame:
    """Aggregate to the inner key (e.g. order), then to the outer key (e.g. client)."""
    first = df.groupBy(*inner).agg(*[v.alias(k) for k, v in inner_aggs.items()])
    return first.groupBy(*outer).agg(*[v.alias(k) for k, v in outer_aggs.items()])


def weighted_mean(df: DataFrame, value: str, weight: str, by: list[str] | None = None) -> DataFrame:
    """sum(value x weight) / sum(weight) and each group's share of the weight total."""
    by = by or []
    agg = df.groupBy(*by).agg(F.try_divide(F.sum(F.col(value) * F.col(weight)), F.sum(weight)).alias("weighted_mean"),
                              F.sum(weight).alias("_w"))
    total = df.select(F.sum(weight)).scalar()
    return agg.withColumn("share", F.try_divide(F.col("_w"), total)).drop("_w")


def first_last(df: DataFrame, by: list[str], order: str, cols: list[str], tie: str | None = None,
               min_rows: int = 2) -> DataFrame:
    """First and last value of ``cols`` per group by ``order`` (ties by ``tie``),
    for groups with at least ``min_rows`` rows; an aggregation, not a window."""
    key = F.struct(F.col(order), F.col(tie)) if tie else F.col(order)
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in cols:
        aggs += [F.min_by(c, key).alias(f"first_{c}"), F.max_by(c, key).alias(f"last_{c}")]
    return df.groupBy(*by).agg(*aggs).filter(F.col("_n") >= min_rows).drop("_n")


def top_k(df: DataFrame, k: int, order: list[tuple[str, bool]], by: list[str] | None = None) -> DataFrame:
    """Largest rows overall (distributed take-ordered) or per group (two-phase)."""
    if not by:
        cols = [F.col(c).asc() if a else F.col(c).desc() for c, a in order]
        return df.orderBy(*cols).limit(k)
    from tabloop.operators.sequence import top_k_per_group
    return top_k_per_group(df, by, order, k)


def top_groups(df: DataFrame, by: str, k: int, value: str) -> DataFrame:
    """Median of ``value`` in the ``k`` most frequent groups (ties by the group value)."""
    from tabloop.operators.quantiles import quantiles
    top = df.groupBy(by).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), F.asc(by)).limit(k)
    chosen = df.join(F.broadcast(top.select(by)), by)
    med = quantiles(chosen, value, [0.5], [by]).withColumnRenamed("q0", f"median_{value}")
    return top.join(med, by, "left").orderBy(F.desc("rows"), F.asc(by))
