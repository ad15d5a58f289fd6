"""Generic time-series operators over (series key, timestamp, value) rows.

A series is one group; its length is bounded by its calendar span at the
chosen frequency, so per-series windows run in bounded tasks while the number
of series scales out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNITS = {"minute": "INTERVAL 1 MINUTE", "hour": "INTERVAL 1 HOUR", "day": "INTERVAL 1 DAY"}


SECONDS = {"minute": 60, "hour": 3600}


def period_start(df: DataFrame, ts: str, unit: str) -> Column:
    """Start of the calendar period that holds ``ts``.

    Minutes and hours of an instant are counted in elapsed time. So the hour that a session zone repeats when daylight
    saving ends stays two hours.
    """
    if unit.lower() in SECONDS and isinstance(df.schema[ts].dataType, T.TimestampType):
        seconds = F.unix_seconds(F.col(ts))
        return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS[unit.lower()])))
    return F.date_trunc(unit, F.col(ts))


def resample(df: DataFrame, ts: str, value: str, every: str = "hour", by: list[str] | None = None,
             agg: str = "sum", fill: float = 0) -> DataFrame:
    """Aggregate to regular periods (every period from each series' first to
    last present), empty periods as ``fill``."""
    by = by or []
    period = period_start(df, ts, every)
    fn = {"sum": F.sum, "mean": F.avg, "count": F.count, "max": F.max, "min": F.min}[agg]
    per = df.groupBy(*by, period.alias("period")).agg(fn(value).alias(value))
    span = per.groupBy(*by).agg(F.min("period").alias("_f"), F.max("period").alias("_l"))
    grid = span.select(*by, F.explode(F.sequence("_f", "_l", F.expr(UNITS[every]))).alias("period"))
    return grid.join(per, [*by, "period"], "left").withColumn(value, F.coalesce(F.col(value), F.lit(fill)))


def add_lags(df: DataFrame, col: str, order: str, lags: int, by: list[str] | None = None) -> DataFrame:
    """``lag_1`` .. ``lag_n`` of ``col`` within each series."""
    w = Window.partitionBy(*(by or [])).orderBy(order)
    return df.withColumns({f"lag_{k}": F.lag(col, k).over(w) for k in range(1, lags + 1)})


def rolling_mean(df: DataFrame, col: str, order: str, n: int, by: list[str] | None = None,
                 name: str = "rolling_mean") -> DataFrame:
    """Mean of the previous ``n`` rows (current excluded), null until ``n`` exist."""
    w = Window.partitionBy(*(by or [])).orderBy(order).rowsBetween(-n, -1)
    return df.withColumn(name, F.when(F.count(col).over(w) == n, F.avg(col).over(w)))


def difference(df: DataFrame, col: str, order: str, by: list[str] | None = None, percent: bool = False) -> DataFrame:
    """First difference, or percent change (null when the previous value is 0)."""
    prev = F.lag(col, 1).over(Window.partitionBy(*(by or [])).orderBy(order))
    d = F.col(col) - prev
    return df.withColumn(f"{col}_pct_change" if percent else f"{col}_diff",
                         F.try_divide(d.cast("double"), prev.cast("double")) * 100 if percent else d)


def sequence_number(df: DataFrame, by: list[str], order: str, name: str = "seq") -> DataFrame:
    """1-based position within each group (groups of bounded size, such as the readings of one batch)."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(order)))


def seasonal_profile(df: DataFrame, ts: str, value: str, unit: str = "hour", by: list[str] | None = None) -> DataFrame:
    """Mean and count of ``value`` by hour, weekday (Monday = 0) or 10-minute slot of the day."""
    t = F.col(ts)
    slot = {"hour": F.hour(t), "weekday": F.weekday(t),
            "slot10": F.hour(t) * 6 + F.floor(F.minute(t) / 10)}[unit]
    return df.groupBy(*(by or []), slot.alias(unit)).agg(F.avg(value).alias("mean"), F.count(value).alias("count"))
