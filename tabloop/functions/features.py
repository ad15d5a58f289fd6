"""Feature-engineering expressions: calendar fields, durations, bands and bins,
keyword categories, text parsing, guarded ratios, row spans and encoders.

Expressions are built-in Spark functions; fitted encoders collect only their
level lists (sized by the number of levels, not by rows).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def calendar_features(ts: Column | str, prefix: str = "") -> dict[str, Column]:
    """Year, month, day, hour, weekday (Monday = 0), day name and the midnight floor."""
    t = _c(ts)
    return {f"{prefix}year": F.year(t), f"{prefix}month": F.month(t), f"{prefix}day": F.dayofmonth(t),
            f"{prefix}hour": F.hour(t), f"{prefix}weekday": F.weekday(t),
            f"{prefix}day_name": F.date_format(t, "EEEE"), f"{prefix}date": F.date_trunc("day", t)}


def duration(start: Column | str, end: Column | str, unit: str = "second") -> Column:
    """Seconds (fractional) or whole days between two timestamps."""
    s, e = _c(start), _c(end)
    if unit == "day":
        return F.datediff(e, s)
    return F.timestamp_diff("MICROSECOND", s, e) / 1e6


def band(col: Column | str, edges: list[float], labels: list[str]) -> Column:
    """Threshold bands: value <= edges[0] -> labels[0], ..., above the last edge -> labels[-1]."""
    c = _c(col)
    expr = F.when(c.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(edges, labels):
        expr = expr.when(c <= edge, F.lit(label))
    return expr.otherwise(F.lit(labels[len(edges)]))


def cut(col: Column | str, edges: list[float], include_lowest: bool = False) -> Column:
    """Right-closed bins (e_i, e_i+1] numbered 0..; duplicate edges dropped;
    outside values are null unless ``include_lowest`` admits the first edge."""
    e = sorted(set(edges))
    c = _c(col)
    below = reduce(lambda a, b: a + b, [(c > F.lit(x)).cast("int") for x in e])
    inside = (c > e[0]) & (c <= e[-1])
    if include_lowest:
        inside = inside | (c == e[0])
    return F.when(inside, F.greatest(below - 1, F.lit(0)))


def qcut_edges(df: DataFrame, col: str, q: int) -> list[float]:
    """Exact interpolated quantile edges 0, 1/q, ..., 1 (q + 1 numbers)."""
    from tabloop.operators.quantiles import quantiles
    row = quantiles(df, col, [i / q for i in range(q + 1)]).first()
    return [v for v in row] if row is not None else []


def equal_width_edges(df: DataFrame, col: str, bins: int) -> list[float]:
    lo, hi = df.select(F.min(col), F.max(col)).first()
    return [lo + (hi - lo) * i / bins for i in range(bins + 1)]


def keyword_category(col: Column | str, rules: list[tuple[str, str]], default: str | None = None,
                     prefix: bool = False) -> Column:
    """The first rule whose keyword the text contains (or starts with) gives the category."""
    c = F.lower(_c(col))
    expr = None
    for keyword, category in rules:
        cond = c.startswith(keyword.lower()) if prefix else c.contains(keyword.lower())
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def split_type_and_name(col: Column | str) -> tuple[Column, Column]:
    """The words before the first one with a capital are the type, the rest, unchanged, is the name.

    Without a capital the whole text is the type and the name is null; without words before it the type is null.
    """
    c = _c(col)
    words = r"(?s)^(\s*(?:[^\p{Lu}\s]\S*\s+)*)(\p{Lu}.*)$"
    name = F.nullif(F.regexp_extract(c, words, 2), F.lit(""))
    kind = F.trim(F.when(name.isNull(), c).otherwise(F.regexp_extract(c, words, 1)))
    return F.nullif(kind, F.lit("")), name


def parse_number(col: Column | str, percent_scale: float | None = 10.0) -> Column:
    """The first run of digits (with an optional decimal part) as a double; a
    value written with % is divided by ``percent_scale`` (97% -> 9.7)."""
    c = _c(col).cast("string")
    num = F.regexp_extract(c, r"(\d+(?:[.,]\d+)?)", 1)
    value = F.regexp_replace(num, ",", ".").try_cast("double")
    if percent_scale:
        value = F.when(c.contains("%"), value / percent_scale).otherwise(value)
    return F.when(num != "", value)


def first_item(col: Column | str, sep: str = ",") -> Column:
    """First entry of a delimited list, trimmed."""
    return F.nullif(F.trim(F.split_part(_c(col), F.lit(sep), F.lit(1))), F.lit(""))


def safe_ratio(num: Column | str, den: Column | str, guard: float = 0.0, inf_to: float | None = 0.0) -> Column:
    """num / (den + guard); a zero divisor gives ``inf_to`` (or null when None)."""
    r = F.try_divide(_c(num), _c(den) + guard)
    return F.coalesce(r, F.lit(inf_to)) if inf_to is not None else r


def derive(df: DataFrame, formulas: dict[str, Column]) -> DataFrame:
    """Add derived columns in one projection."""
    return df.withColumns(formulas)


def row_time_span(cols: list[str]) -> dict[str, Column]:
    """Earliest, latest, span in seconds and mean gap span / (n - 1) across timestamp columns."""
    present = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in cols])
    first = F.least(*[F.col(c) for c in cols])
    last = F.greatest(*[F.col(c) for c in cols])
    span = F.timestamp_diff("MICROSECOND", first, last) / 1e6
    return {"first_time": first, "last_time": last, "span_sec": span,
            "mean_gap_sec": F.when(present > 1, span / (present - 1))}


def one_hot(df: DataFrame, cols: list[str], drop_first: bool = True,
            levels: dict[str, list] | None = None) -> tuple[DataFrame, dict[str, list]]:
    """0/1 columns ``<col>_<level>`` for sorted levels (the first dropped);
    unseen values are all zero. Pass the returned levels to encode new rows."""
    if levels is None:
        levels = {c: sorted(r[0] for r in df.select(c).distinct().filter(F.col(c).isNotNull()).collect())
                  for c in cols}
    out = {}
    for c in cols:
        for lvl in levels[c][1 if drop_first else 0:]:
            out[f"{c}_{lvl}"] = (F.col(c) == F.lit(lvl)).cast("int")
    return df.withColumns(out).fillna(0, subset=list(out)), levels


def ordinal_encode(df: DataFrame, cols: list[str], order: str = "sorted", by: str | None = None,
                   codes: dict[str, DataFrame] | None = None) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Integer codes by sorted value or by first appearance (``by`` orders
    appearance); unseen values get -1. Codes are small dictionary tables joined
    back on the value."""
    from pyspark.sql import Window
    codes = dict(codes or {})
    for c in cols:
        if c not in codes:
            vals = df.filter(F.col(c).isNotNull())
            if order == "sorted":
                d = vals.select(c).distinct()
                w = Window.orderBy(c)
            else:
                d = vals.groupBy(c).agg(F.min(by).alias("_first"))
                w = Window.orderBy("_first", c)
            codes[c] = d.withColumn(f"{c}_code", (F.row_number().over(w) - 1).cast("int")).select(c, f"{c}_code")
        df = df.join(codes[c], c, "left").withColumn(f"{c}_code", F.coalesce(F.col(f"{c}_code"), F.lit(-1)))
    return df, codes
