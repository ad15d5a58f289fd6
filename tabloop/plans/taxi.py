"""Taxi demand jobs: hourly series per zone and their diagnostics.

The raw 10-minute log is first reduced to one row per zone and hour. A zone's
hourly series is bounded by its calendar span (4,416 hours for six months),
not by the raw row count, so per-zone windows and per-zone pandas tasks work
on small, bounded groups while the number of zones scales out across tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabloop.sources.tables import read_table

MAX_LAG = 30
WEEK = 168
ACF_LAGS = 190


# --------------------------------------------------------------------------- hourly series

def whole_hour(ts: str) -> Column:
    """The hour of a zone-less timestamp, whatever zone the session is in."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_series(taxi: DataFrame) -> DataFrame:
    """num_orders per zone and hour (exact duplicate rows once), every hour from
    the zone's first to its last, 0 where nothing was recorded; ``t`` counts
    hours from the zone's first hour and ``n`` is the series length."""
    hourly = taxi.distinct().groupBy("zone_id", whole_hour("ts").alias("hour_start")) \
        .agg(F.sum("num_orders").cast("bigint").alias("num_orders"))
    span = hourly.groupBy("zone_id").agg(F.min("hour_start").alias("_first"), F.max("hour_start").alias("_last"))
    hours = F.sequence("_first", "_last", F.expr("INTERVAL 1 HOUR"))
    grid = span.select("zone_id", F.size(hours).cast("long").alias("n"), F.posexplode(hours).alias("t", "hour_start"))
    return grid.join(hourly, ["zone_id", "hour_start"], "left").select(
        "zone_id", "hour_start",
        F.coalesce("num_orders", F.lit(0)).cast("bigint").alias("num_orders"),
        F.col("t").cast("long").alias("t"), "n")


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_series(read_table(spark, data_dir, "taxi_orders"))


def taxi_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return _series(spark, data_dir).select("zone_id", "hour_start", "num_orders")


_SERIES_CTE = """
with d as (select distinct * from taxi_orders),
h as (select zone_id, date_trunc('hour', ts) as hour_start, sum(num_orders) as y from d group by all),
sp as (select zone_id, min(hour_start) as f, max(hour_start) as l from h group by zone_id),
g as (select zone_id, f, unnest(generate_series(f, l, interval 1 hour)) as hour_start,
             (epoch(l) - epoch(f)) / 3600 + 1 as n from sp),
s as (select g.zone_id, g.hour_start, coalesce(h.y, 0)::bigint as num_orders,
             ((epoch(g.hour_start) - epoch(g.f)) / 3600)::bigint as t, g.n::bigint as n
      from g left join h using (zone_id, hour_start))
"""

TAXI_HOURLY_SERIES_SQL = _SERIES_CTE + "select zone_id, hour_start, num_orders from s"


def _zone_order() -> Window:
    return Window.partitionBy("zone_id").orderBy("t")


# --------------------------------------------------------------------------- features

def lag_features(series: DataFrame, max_lag: int = MAX_LAG, window: int = WEEK) -> DataFrame:
    """Calendar fields, lags 1..max_lag and the mean of the previous ``window`` hours."""
    w = _zone_order()
    prev = w.rowsBetween(-window, -1)
    return series.select(
        "zone_id", "hour_start", "num_orders",
        F.hour("hour_start").alias("hour"), F.dayofmonth("hour_start").alias("day"),
        F.weekday("hour_start").alias("dayofweek"),
        *[F.lag("num_orders", k).over(w).alias(f"lag_{k}") for k in range(1, max_lag + 1)],
        F.when(F.count("num_orders").over(prev) == window, F.avg("num_orders").over(prev)).alias("rolling_mean"),
        "t", "n")


def taxi_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return lag_features(_series(spark, data_dir)).drop("t", "n")


TAXI_LAG_FEATURES_SQL = _SERIES_CTE + """
select zone_id, hour_start, num_orders, hour(hour_start)::integer as hour, day(hour_start)::integer as day,
  (isodow(hour_start) - 1)::integer as dayofweek, """ + ", ".join(
    f"lag(num_orders, {k}) over (partition by zone_id order by t) as lag_{k}" for k in range(1, MAX_LAG + 1)) + """,
  case when count(num_orders) over (partition by zone_id order by t rows between 168 preceding and 1 preceding) = 168
       then avg(num_orders) over (partition by zone_id order by t rows between 168 preceding and 1 preceding)
  end as rolling_mean
from s
"""


def seasonal_decompose(series: DataFrame, period: int = 24) -> DataFrame:
    """Additive decomposition with a centred moving-average trend (half weights at
    both ends for an even period), a zero-mean seasonal profile and the residual."""
    half = period // 2
    w = _zone_order()
    full = w.rowsBetween(-half, half)
    y = F.col("num_orders").cast("double")
    if period % 2 == 0:
        total = F.sum(y).over(full) - 0.5 * (F.lag(y, half).over(w) + F.lead(y, half).over(w))
    else:
        total = F.sum(y).over(full)
    trend = F.when(F.count(y).over(full) == 2 * half + 1, total / period)
    with_trend = series.withColumn("trend", trend).withColumn("_pos", (F.col("t") % period).cast("int"))
    means = with_trend.filter(F.col("trend").isNotNull()).groupBy("zone_id", "_pos") \
        .agg(F.avg(F.col("num_orders") - F.col("trend")).alias("_m"))
    centred = means.withColumn("seasonal", F.col("_m") - F.avg("_m").over(Window.partitionBy("zone_id")))
    out = with_trend.join(centred.select("zone_id", "_pos", "seasonal"), ["zone_id", "_pos"], "left")
    return out.select("zone_id", "hour_start", "num_orders", "trend", "seasonal",
                      (F.col("num_orders") - F.col("trend") - F.col("seasonal")).alias("residual"))


def taxi_seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    return seasonal_decompose(_series(spark, data_dir))


TAXI_SEASONAL_DECOMPOSE_SQL = _SERIES_CTE + """,
tr as (select *, case when count(*) over w25 = 25 then
          (sum(num_orders) over w25 - 0.5 * (lag(num_orders, 12) over w + lead(num_orders, 12) over w)) / 24 end as trend,
          t % 24 as pos
       from s window w as (partition by zone_id order by t),
                     w25 as (partition by zone_id order by t rows between 12 preceding and 12 following)),
m as (select zone_id, pos, avg(num_orders - trend) as m from tr where trend is not null group by all),
c as (select zone_id, pos, m - avg(m) over (partition by zone_id) as seasonal from m)
select zone_id, hour_start, num_orders, trend, seasonal, num_orders - trend - seasonal as residual
from tr left join c using (zone_id, pos)
"""


def taxi_weekly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _series(spark, data_dir)
    return s.groupBy("zone_id", F.weekday("hour_start").alias("weekday"), F.hour("hour_start").alias("hour")) \
        .agg(F.avg("num_orders").alias("mean_orders"), F.count(F.lit(1)).alias("hours"))


TAXI_WEEKLY_PROFILE_SQL = _SERIES_CTE + """
select zone_id, (isodow(hour_start) - 1)::integer as weekday, hour(hour_start)::integer as hour,
  avg(num_orders) as mean_orders, count(*) as hours from s group by all
"""


def taxi_segment_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _series(spark, data_dir)
    third = F.floor(F.col("n") / 3)
    two = F.floor(2 * F.col("n") / 3)
    seg = F.when(F.col("t") < third, 1).when(F.col("t") < two, 2).otherwise(3)
    return s.groupBy("zone_id", seg.alias("segment")).agg(
        F.avg("num_orders").alias("mean"), F.stddev_samp("num_orders").alias("std"))


TAXI_SEGMENT_STABILITY_SQL = _SERIES_CTE + """
select zone_id, (case when t < n // 3 then 1 when t < 2 * n // 3 then 2 else 3 end)::integer as segment,
  avg(num_orders) as mean, stddev_samp(num_orders) as std from s group by all
"""


def taxi_hourly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _series(spark, data_dir)
    prev = F.lag("num_orders", 1).over(_zone_order())
    diff = F.col("num_orders") - prev
    return s.select("zone_id", "hour_start", diff.alias("diff"),
                    F.try_divide(diff.cast("double"), prev.cast("double")) * 100).toDF(
        "zone_id", "hour_start", "diff", "pct_change")


TAXI_HOURLY_CHANGE_SQL = _SERIES_CTE + """
select zone_id, hour_start, num_orders - lag(num_orders) over w as diff,
  (num_orders - lag(num_orders) over w) / nullif(lag(num_orders) over w, 0) * 100 as pct_change
from s window w as (partition by zone_id order by t)
"""


# --------------------------------------------------------------------------- splits and baselines

def test_size(n: Column, share: float = 0.1) -> Column:
    return F.ceil(n * share)


def taxi_naive_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _series(spark, data_dir)
    is_test = F.col("t") >= F.col("n") - test_size(F.col("n"))
    prev = F.lag("num_orders", 1).over(_zone_order())
    marked = s.withColumn("_test", is_test).withColumn("_prev", prev)
    med = marked.filter(~F.col("_test")).groupBy("zone_id").agg(F.median("num_orders").alias("_med"))
    test = marked.filter("_test").join(med, "zone_id", "left")
    scores = test.groupBy("zone_id").agg(
        F.sqrt(F.avg(F.pow(F.col("num_orders") - F.col("_med"), 2))).alias("median"),
        F.sqrt(F.avg(F.pow(F.col("num_orders") - F.col("_prev"), 2))).alias("previous"))
    return scores.unpivot("zone_id", ["median", "previous"], "baseline", "rmse")


TAXI_NAIVE_BASELINES_SQL = _SERIES_CTE + """,
m as (select *, t >= n - ceil(0.1 * n) as test, lag(num_orders) over (partition by zone_id order by t) as prev from s),
md as (select zone_id, median(num_orders) as med from m where not test group by zone_id)
select zone_id, 'median' as baseline, sqrt(avg((num_orders - med) ^ 2)) as rmse from m join md using (zone_id)
  where test group by zone_id
union all
select zone_id, 'previous', sqrt(avg((num_orders - prev) ^ 2)) from m where test group by zone_id
"""


def time_folds(series: DataFrame, folds: int = 10, share: float = 0.1) -> DataFrame:
    """Expanding-window folds over each zone's training hours (all but the last
    ceil(share x n)): with m training hours and s = m // (folds + 1), fold k tests
    indexes [m - (folds + 1 - k)s, m - (folds - k)s). Pure arithmetic per zone."""
    zones = series.groupBy("zone_id").agg(F.min("hour_start").alias("_first"), F.max("n").alias("n"))
    m = F.col("n") - test_size(F.col("n"), share)
    s = F.floor(m / (folds + 1))
    z = zones.withColumn("_m", m).withColumn("_s", s).filter(F.col("_s") > 0)
    k = F.col("fold")
    start = F.col("_m") - (folds + 1 - k) * F.col("_s")
    end = F.col("_m") - (folds - k) * F.col("_s") - 1
    return z.select("zone_id", "_first", "_m", "_s", F.explode(F.sequence(F.lit(1), F.lit(folds))).alias("fold")) \
        .select("zone_id", F.col("fold").cast("int"), start.cast("long").alias("train_hours"),
                F.timestamp_add("HOUR", start, F.col("_first")).alias("test_start"),
                F.timestamp_add("HOUR", end, F.col("_first")).alias("test_end"))


def taxi_time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_folds(_series(spark, data_dir))


TAXI_TIME_FOLDS_SQL = _SERIES_CTE + """,
z as (select zone_id, min(hour_start) as f, max(n) as n from s group by zone_id),
q as (select zone_id, f, (n - ceil(0.1 * n))::bigint as m, floor((n - ceil(0.1 * n)) / 11)::bigint as sz from z)
select zone_id, k::integer as fold, (m - (11 - k) * sz)::bigint as train_hours,
  f + to_hours((m - (11 - k) * sz)::bigint) as test_start, f + to_hours((m - (10 - k) * sz - 1)::bigint) as test_end
from q, range(1, 11) r(k) where sz > 0
"""


# --------------------------------------------------------------------------- per-zone statistics

def _acf(pdf: pd.DataFrame, max_lag: int) -> pd.DataFrame:
    pdf = pdf.sort_values("t")
    y = pdf["num_orders"].to_numpy(dtype=float)
    n = len(y)
    d = y - y.mean()
    den = float(d @ d)
    lags = np.arange(1, min(max_lag, n - 1) + 1)
    vals = [float(d[:n - k] @ d[k:]) / den if den > 0 else None for k in lags]
    return pd.DataFrame({"zone_id": pdf["zone_id"].iloc[0], "lag": lags.astype("int32"), "acf": vals})


def autocorrelation(series: DataFrame, max_lag: int = ACF_LAGS) -> DataFrame:
    """Autocorrelation around the overall mean at lags 1..max_lag per zone."""
    schema = "zone_id int, lag int, acf double"
    return series.select("zone_id", "t", "num_orders").groupBy("zone_id") \
        .applyInPandas(lambda pdf: _acf(pdf, max_lag), schema)


def taxi_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    return autocorrelation(_series(spark, data_dir))


TAXI_AUTOCORRELATION_SQL = _SERIES_CTE + """,
c as (select *, num_orders - avg(num_orders) over (partition by zone_id) as d from s),
den as (select zone_id, sum(d * d) as den, max(n) as n from c group by zone_id),
l as (select zone_id, unnest(range(1, 191)) as lag from den)
select l.zone_id, l.lag::integer as lag, sum(a.d * b.d) / nullif(any_value(den.den), 0) as acf
from l join den using (zone_id) join c a on a.zone_id = l.zone_id
join c b on b.zone_id = a.zone_id and b.t = a.t + l.lag
where l.lag < den.n group by all
"""


# Approximate p-value surface of the Dickey-Fuller t-statistic for a model with a
# constant and one series (MacKinnon 1994, as published): bounds, switch point
# and the polynomial coefficients (constant term first) of the normal quantile.
_ADF_MAX_STAT = 2.74
_ADF_MIN_STAT = -18.83
_ADF_STAR_STAT = -1.61
_ADF_SMALL_P = [2.1659, 1.4412, 0.038269]
_ADF_LARGE_P = [1.7339, 0.93202, -0.12745, -0.010368]


def mackinnon_p(stat: float) -> float:
    """p-value of an ADF statistic (constant only) from MacKinnon's approximation."""
    if stat > _ADF_MAX_STAT:
        return 1.0
    if stat < _ADF_MIN_STAT:
        return 0.0
    coef = _ADF_SMALL_P if stat <= _ADF_STAR_STAT else _ADF_LARGE_P
    z = sum(c * stat ** i for i, c in enumerate(coef))
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def _ols_t(X: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ beta
    ssr = float(resid @ resid)
    return beta, ssr, resid


def adf_test(y: np.ndarray) -> tuple[int, float, float]:
    """Augmented Dickey-Fuller test with a constant, lag order by AIC.

    Returns (lag, statistic, p-value)."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    dy = np.diff(y)
    max_lag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    max_lag = max(0, min(max_lag, (len(dy) - 3) // 2))

    def design(p: int, start: int) -> tuple[np.ndarray, np.ndarray]:
        lags = [dy[start - i:len(dy) - i] for i in range(1, p + 1)]
        return np.column_stack([np.ones(len(dy) - start), y[start:len(dy)], *lags]), dy[start:]

    best_p, best_aic = 0, float("inf")
    for p in range(max_lag + 1):
        X, target = design(p, max_lag)
        _, ssr, _ = _ols_t(X, target)
        m = len(target)
        llf = -m / 2.0 * (math.log(2 * math.pi) + math.log(ssr / m) + 1) if ssr > 0 else float("inf")
        aic = -2 * llf + 2 * X.shape[1]
        if aic < best_aic:
            best_p, best_aic = p, aic
    X, target = design(best_p, best_p)
    beta, ssr, _ = _ols_t(X, target)
    dof = len(target) - X.shape[1]
    sigma2 = ssr / dof
    cov = sigma2 * np.linalg.pinv(X.T @ X)
    stat = float(beta[1] / math.sqrt(cov[1, 1])) if cov[1, 1] > 0 else float("nan")
    return best_p, stat, mackinnon_p(stat)


def _adf_zone(pdf: pd.DataFrame) -> pd.DataFrame:
    y = pdf.sort_values("t")["num_orders"].to_numpy(dtype=float)
    rows = []
    for name, series in (("raw", y), ("diff", np.diff(y))):
        lag, stat, p = adf_test(series)
        rows.append((int(pdf["zone_id"].iloc[0]), name, lag, stat, p, p < 0.05))
    return pd.DataFrame(rows, columns=["zone_id", "series", "lag", "statistic", "p_value", "stationary"])


def stationarity_tests(series: DataFrame) -> DataFrame:
    """ADF test of each zone's hourly series and its first difference, one pandas task per zone."""
    schema = "zone_id int, series string, lag int, statistic double, p_value double, stationary boolean"
    return series.select("zone_id", "t", "num_orders").groupBy("zone_id").applyInPandas(_adf_zone, schema)


def taxi_stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return stationarity_tests(_series(spark, data_dir))


def taxi_series_schema() -> T.StructType:
    return T.StructType([T.StructField("zone_id", T.IntegerType()), T.StructField("hour_start", T.TimestampNTZType()),
                         T.StructField("num_orders", T.LongType())])
