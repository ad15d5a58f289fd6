"""Missing-value imputation: constants, group medians, cascades, statistics, rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloop.operators.group_join import join_groups
from tabloop.operators.quantiles import quantiles
from tabloop.session import ensure_checkpoint_dir

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def fill_constant(df: DataFrame, numeric: float = -1, text: str = "unknown",
                  cols: list[str] | None = None) -> DataFrame:
    """Sentinel fill by type: numbers get ``numeric``, strings get ``text``."""
    fills = {}
    for f in df.schema.fields:
        if cols is not None and f.name not in cols:
            continue
        if isinstance(f.dataType, NUMERIC):
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(numeric).cast(f.dataType))
        elif isinstance(f.dataType, T.StringType) and text is not None:
            fills[f.name] = F.coalesce(F.col(f.name), F.lit(text))
    return df.withColumns(fills)


def group_medians(df: DataFrame, col: str, by: list[str], name: str = "_median") -> DataFrame:
    """Exact median of ``col`` per key; rows with a null key form no group."""
    keyed = df
    for k in by:
        keyed = keyed.filter(F.col(k).isNotNull())
    return quantiles(keyed, col, [0.5], by).withColumnRenamed("q0", name)


def fill_group_median(df: DataFrame, col: str, by: list[str], out: str | None = None) -> DataFrame:
    """Fill nulls of ``col`` with the exact median of its group.

    A null key or an all-null group leaves the value null.
    """
    out = out or col
    med = group_medians(df, col, by)
    return join_groups(df, med, by, "left") \
        .withColumn(out, F.coalesce(F.col(col), F.col("_median"))).drop("_median")


def fill_cascade(df: DataFrame, col: str, keys: list[str], out: str = "filled", level_col: str = "fill_level") -> DataFrame:
    """Group-median fill over ever coarser keys, ending with the overall median.

    Level 1 uses all keys, each next level drops the last key, the final level
    uses none. Medians at a level see the values filled by earlier levels and
    fill only values still null. ``level_col`` is 0 for given values and the
    level that filled the rest.

    All gaps with the same keys get the same value. So rows are counted per keys
    and value once, every level works on these counts, and the rows are read
    again only to be joined with the value for their keys.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counts = df.groupBy(*keys, F.col(col).cast("double").alias("_value")).agg(F.count(F.lit(1)).alias("_rows")).checkpoint()
    given = counts.where(F.col("_value").isNotNull())
    gaps = counts.where(F.col("_value").isNull()).withColumn("_level", F.lit(None).cast("int"))
    for level, by in enumerate([keys[:n] for n in range(len(keys), -1, -1)], start=1):
        known = given.unionByName(gaps.drop("_level").where(F.col("_value").isNotNull()))
        for key in by:
            known = known.where(F.col(key).isNotNull())
        medians = quantiles(known, "_value", [0.5], by, weight="_rows")
        gaps = join_groups(gaps, medians, by, "left") if by else gaps.withColumn("q0", F.lit(medians.first()[0]).cast("double"))
        gaps = gaps.withColumn("_level", F.when(F.col("_value").isNull() & F.col("q0").isNotNull(), level).otherwise(F.col("_level"))) \
            .withColumn("_value", F.coalesce("_value", "q0")).drop("q0")
    found = join_groups(df, gaps.drop("_rows"), keys, "left", nulls_match=True)
    missing = F.col(col).isNull()
    return found.withColumns({level_col: F.when(missing, F.col("_level")).otherwise(0),
                              out: F.when(missing, F.col("_value")).otherwise(F.col(col))}).drop("_value", "_level")


def fill_statistic(df: DataFrame, col: str, stat: str = "median", of: DataFrame | None = None) -> DataFrame:
    """Fill nulls with the column's maximum, minimum, mean or exact median, taken from ``of`` if given."""
    given = df if of is None else of
    if stat == "median":
        value = F.lit(quantiles(given, col, [0.5]).first()[0]).cast(df.schema[col].dataType)
    else:
        value = given.select({"max": F.max, "min": F.min, "mean": F.avg}[stat](col)).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), value))


def fill_by_rule(df: DataFrame, col: str, by: str, values: dict) -> DataFrame:
    """The fill value depends on a category: ``values`` maps category to fill."""
    expr = None
    for category, value in values.items():
        cond = F.col(by) == F.lit(category)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return df.withColumn(col, F.coalesce(F.col(col), expr)) if expr is not None else df
