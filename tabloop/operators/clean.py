"""Cleaning operators: names, text, duplicates, recodes, rule-based repairs."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_columns(df: DataFrame, style: str = "snake") -> DataFrame:
    """Rename columns: 'lower', 'underscore' (white space to _) or 'snake'
    (_ before each non-initial capital, Latin or Cyrillic, then lower case).
    Raises when two columns would get the same name."""
    def rename(name: str) -> str:
        if style == "lower":
            return name.lower()
        if style == "underscore":
            return re.sub(r"\s+", "_", name.strip())
        spaced = re.sub(r"\s+", "_", name.strip())
        return re.sub(r"(?<!^)(?<!_)([A-ZА-ЯЁ])", r"_\1", spaced).lower()
    names = [rename(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"renaming makes duplicate columns: {names}")
    return df.toDF(*names)


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind, not only blanks."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def normalize_text(col: Column | str, lower: bool = True) -> Column:
    """Trim and collapse white-space runs to one space, optionally lower-case."""
    c = F.regexp_replace(strip_ws(col), r"\s+", " ")
    return F.lower(c) if lower else c


def normalize_strings(df: DataFrame, lower: bool = True, cols: list[str] | None = None) -> DataFrame:
    """Apply ``normalize_text`` to every string column (or the listed ones)."""
    cols = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: normalize_text(c, lower) for c in cols})


def blank_to_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Empty (or all-blank) strings become null."""
    cols = cols or [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(strip_ws(c) != "", F.col(c)) for c in cols})


def duplicate_report(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """One row: rows, distinct_rows, surplus, surplus_share and duplicate_groups.

    Rows are equal when equal in ``subset`` (all columns by default), null
    equal to null. One aggregation with map-side combine: copies collapse
    before the shuffle.
    """
    subset = subset or df.columns
    groups = df.groupBy(*subset).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).alias("duplicate_groups"),
    ).select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        "distinct_rows",
        (F.coalesce(F.col("rows"), F.lit(0)) - F.col("distinct_rows")).cast("bigint").alias("surplus"),
        F.try_divide(F.col("rows") - F.col("distinct_rows"), F.col("rows")).alias("surplus_share"),
        "duplicate_groups",
    )


def duplicate_members(df: DataFrame, subset: list[str]) -> DataFrame:
    """All rows that belong to a duplicate group on ``subset``, with the group size."""
    keys = {c: f"_key{i}" for i, c in enumerate(subset)}
    sizes = df.groupBy(*(F.col(c).alias(k) for c, k in keys.items())).agg(F.count(F.lit(1)).alias("group_rows")).filter("group_rows > 1")
    same = [F.col(c).eqNullSafe(F.col(k)) for c, k in keys.items()]  # a null key makes a group too
    return df.join(sizes, same, "inner").drop(*keys.values())


def drop_duplicates(df: DataFrame, subset: list[str] | None = None, order_by: str | None = None) -> DataFrame:
    """Keep one row per ``subset`` key: any one, or the first by ``order_by``.

    Keep-first is an aggregation (``min_by`` over a struct), so a key with a
    huge number of copies is combined map-side instead of sorted in one task.
    """
    if order_by is None:
        return df.dropDuplicates(subset) if subset else df.distinct()
    others = [c for c in df.columns if c not in subset]
    picked = df.groupBy(*subset).agg(
        F.min_by(F.struct(*others), F.struct(F.col(order_by), *[F.col(c) for c in others])).alias("_r"))
    return picked.select(*subset, "_r.*").select(*df.columns)


def recode(df: DataFrame, col: str, mapping: dict[str, str]) -> DataFrame:
    """Replace spelling variants by their canonical value; unmapped values pass through."""
    if not mapping:
        return df
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return df.withColumn(col, F.coalesce(F.try_element_at(lookup, F.col(col)), F.col(col)))


def drop_inconsistent(df: DataFrame, parts: list[str], total: str) -> DataFrame:
    """Drop rows whose parts add up to more than the total; rows with nulls stay."""
    summed = reduce(lambda a, b: a + b, [F.col(c) for c in parts])
    return df.filter(~F.coalesce(summed > F.col(total), F.lit(False)))


def repair_values(df: DataFrame, rules: list[tuple[str, Column, Column]]) -> DataFrame:
    """Ordered conditional fixes: each rule is (column, condition, new value)."""
    for col, cond, value in rules:
        df = df.withColumn(col, F.when(cond, value).otherwise(F.col(col)))
    return df


NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def select_by_role(df: DataFrame, role: str, max_levels: int = 20, keep: list[str] | None = None) -> list[str]:
    """Column names by role: 'numeric', 'text', 'binary_text' (two values),
    'multi_text' (more), 'discrete' (numeric with at most ``max_levels``
    values) or 'continuous'. Distinct counts come from one aggregation."""
    fields = [f for f in df.schema.fields if keep is None or f.name in keep]
    numeric = [f.name for f in fields if isinstance(f.dataType, NUMERIC_TYPES)]
    text = [f.name for f in fields if isinstance(f.dataType, T.StringType)]
    if role == "numeric":
        return numeric
    if role == "text":
        return text
    cols = text if role in ("binary_text", "multi_text") else numeric
    if not cols:
        return []
    counts = df.agg(*[F.count_distinct(c).alias(c) for c in cols]).first().asDict()
    if role == "binary_text":
        return [c for c in cols if counts[c] == 2]
    if role == "multi_text":
        return [c for c in cols if counts[c] > 2]
    if role == "discrete":
        return [c for c in cols if counts[c] <= max_levels]
    return [c for c in cols if counts[c] > max_levels]


def filter_rows(df: DataFrame, ranges: dict[str, tuple] | None = None, include: dict[str, list] | None = None,
                exclude: dict[str, list] | None = None, not_null: list[str] | None = None,
                expr: str | None = None) -> DataFrame:
    """Inclusive ranges (None leaves a side open), value lists to keep or drop,
    required columns and a SQL condition."""
    cond = F.lit(True)
    for c, (lo, hi) in (ranges or {}).items():
        if lo is not None:
            cond = cond & (F.col(c) >= lo)
        if hi is not None:
            cond = cond & (F.col(c) <= hi)
    for c, vals in (include or {}).items():
        cond = cond & F.col(c).isin(vals)
    for c, vals in (exclude or {}).items():
        cond = cond & ~F.coalesce(F.col(c).isin(vals), F.lit(False))
    for c in not_null or []:
        cond = cond & F.col(c).isNotNull()
    if expr:
        cond = cond & F.expr(expr)
    return df.filter(cond)


def coerce_types(df: DataFrame, types: dict[str, str], date_format: str | None = None) -> DataFrame:
    """Casts that never fail: bad values become null; floats to integers truncate."""
    out = {}
    for c, t in types.items():
        src = df.schema[c].dataType
        if t in ("int", "bigint", "smallint", "tinyint") and isinstance(src, (T.FloatType, T.DoubleType)):
            out[c] = F.when(F.col(c).isNotNull(), F.floor(F.abs(F.col(c))) * F.signum(F.col(c))).try_cast(t)
        elif t in ("timestamp", "timestamp_ntz") and isinstance(src, T.StringType):
            out[c] = (F.try_to_timestamp(F.col(c), F.lit(date_format)) if date_format
                      else F.try_to_timestamp(F.col(c))).cast(t)
        elif t == "date" and isinstance(src, T.StringType):
            out[c] = F.try_to_timestamp(F.col(c), F.lit(date_format or "yyyy-MM-dd")).cast("date")
        else:
            out[c] = F.col(c).try_cast(t)
    return df.withColumns(out)


def unparseable_values(df: DataFrame, col: str, dtype: str = "double") -> DataFrame:
    """Distinct non-null values of ``col`` that do not parse as ``dtype``, with their row counts."""
    return df.filter(F.col(col).isNotNull() & F.col(col).try_cast(dtype).isNull()) \
        .groupBy(col).agg(F.count(F.lit(1)).alias("rows"))


def check_data(df: DataFrame, style: str = "snake", lower_text: bool = False,
               dedupe: bool = True) -> dict[str, DataFrame]:
    """Clean names and text, drop exact copies, and return the clean frame with
    its missing-value report and description (all lazy DataFrames)."""
    from tabloop.operators.profile import describe, missing_report
    clean = normalize_strings(normalize_columns(df, style), lower=lower_text)
    if dedupe:
        clean = clean.distinct()
    numeric = [f.name for f in clean.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    return {"clean": clean, "missing": missing_report(clean),
            "duplicates": duplicate_report(df), "describe": describe(clean, numeric) if numeric else None}


def repair_by_ratio(df: DataFrame, col: str, basis: str) -> DataFrame:
    """A negative ``col`` becomes basis x (mean(basis) / mean(col) - 1), means over all rows as given."""
    k = df.select((F.avg(basis) / F.avg(col) - 1).alias("k")).scalar()
    return df.withColumn(col, F.when(F.col(col) < 0, F.col(basis) * k).otherwise(F.col(col)))


def trim_quantiles(df: DataFrame, cols: list[str], q: float = 0.99, sequential: bool = False) -> DataFrame:
    """Keep rows whose values are at most the q-quantile of each column (rows with
    a null go); cut-offs are computed once on the input, or again after each trim."""
    from tabloop.operators.quantiles import quantiles
    if not sequential:
        cuts = {c: quantiles(df, c, [q]).first()[0] for c in cols}
    out = df
    for c in cols:
        cut = quantiles(out, c, [q]).first()[0] if sequential else cuts[c]
        if cut is not None:
            out = out.filter(F.col(c) <= F.lit(cut))
    return out
