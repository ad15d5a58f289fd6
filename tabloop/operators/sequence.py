"""Order-dependent operators that must not funnel a whole table or group into one task.

``ordered_cumsum`` gives exact running sums (and so row numbers and ranks) in
a global or per-group order. The rows are range-partitioned on (group, order),
so a group larger than one partition spans several tasks; a window sums up
each slice, and a small table of slice totals supplies the offset each slice
starts from. The partitioned data is checkpointed first, so the totals and the
running sums see exactly the same slices, even after an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabloop.session import ensure_checkpoint_dir


def seeded_hash(seed: int, *cols: str | Column) -> Column:
    """A reproducible pseudo-random 64-bit number per row, from a seed and key columns."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def ordered_cumsum(df: DataFrame, order: list[Column], sum_cols: list[str], by: list[str] | None = None,
                   partitions: int | None = None, suffix: str = "_cum", total_suffix: str | None = None) -> DataFrame:
    """Add ``<col><suffix>``: the running sum of each ``sum_cols`` column in
    ``order`` (within ``by`` groups), current row included, nulls as 0.

    With ``total_suffix`` each row also gets its group's total. ``order`` must
    make rows unique within a group for the result to be deterministic; add a
    key column as the last tie breaker.
    """
    by = by or []
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    ranged = df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in by], *order) \
        .withColumn("_slice", F.spark_partition_id()).checkpoint()

    inside = Window.partitionBy("_slice", *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumns({f"_in_{c}": F.sum(F.coalesce(F.col(c), F.lit(0))).over(inside) for c in sum_cols})

    slices = ranged.groupBy("_slice", *by).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(f"_sum_{c}") for c in sum_cols])
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        F.col("_slice").alias("_of_slice"), *[F.col(b).alias(f"_of_{i}") for i, b in enumerate(by)],
        *[F.coalesce(F.sum(f"_sum_{c}").over(earlier), F.lit(0)).alias(f"_before_{c}") for c in sum_cols],
        *[F.sum(f"_sum_{c}").over(group).alias(f"{c}{total_suffix}") for c in sum_cols if total_suffix])
    same = F.col("_slice") == F.col("_of_slice")
    for i, b in enumerate(by):
        same = same & F.col(b).eqNullSafe(F.col(f"_of_{i}"))
    # without groups there is one row per partition
    joined = summed.join(slices if by else F.broadcast(slices), same)
    return joined.withColumns({f"{c}{suffix}": F.col(f"_in_{c}") + F.col(f"_before_{c}") for c in sum_cols}) \
        .drop("_slice", "_of_slice", *[f"_of_{i}" for i in range(len(by))],
              *[f"{part}_{c}" for part in ("_in", "_before") for c in sum_cols])


def row_numbers(df: DataFrame, order: list[Column], by: list[str] | None = None, name: str = "row_number") -> DataFrame:
    """1-based position of each row in ``order`` (within ``by`` groups), without a task per group."""
    out = ordered_cumsum(df.withColumn("_one", F.lit(1)), order, ["_one"], by=by)
    return out.withColumn(name, F.col("_one_cum").cast("long")).drop("_one", "_one_cum")


def top_k_per_group(df: DataFrame, by: list[str], order: list[tuple[str, bool]], k: int) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` ((column, ascending) pairs), nulls last.

    Spark keeps each task's own first ``k`` rows per group before the shuffle.
    End ``order`` with a key for a deterministic choice.
    """
    sort_cols = [F.col(c).asc_nulls_last() if a else F.col(c).desc_nulls_last() for c, a in order]
    return df.withColumn("_r", F.row_number().over(Window.partitionBy(*by).orderBy(*sort_cols))) \
        .filter(F.col("_r") <= k).drop("_r")
