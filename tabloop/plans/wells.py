"""Oil-well jobs: per-region profiles, duplicates, linear product model,
break-even economics and bootstrap risk of choosing wells.

Regions are few but each is a third of the table, so nothing here puts one
region in one task: statistics are aggregates with map-side combine, the top
wells come from a two-phase top-k, and bootstrap samples are seeded hash draws
joined to a range-partitioned dense row index.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tabloop.operators.profile import box_stats, correlation_long, density_grid, describe, histogram, kde, strength_label
from tabloop.operators.sequence import row_numbers, seeded_hash, top_k_per_group
from tabloop.operators.stats import f_regression, ols_by_group, poisson1_weights, predict_linear, uniform_hash
from tabloop.operators.vector_sums import vector_sums
from tabloop.sources.tables import read_table

FEATURES = ["f0", "f1", "f2"]
COLUMNS = [*FEATURES, "product"]

# Economics of a development programme: wells chosen, budget and revenue per unit of product.
WELLS_CHOSEN = 200
BUDGET = 10_000_000_000
REVENUE_PER_UNIT = 450_000
SAMPLE_SIZE = 500


def _wells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wells")


def wells_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe(_wells(spark, data_dir), COLUMNS, by=["region"])


def _long_sql(body: str) -> str:
    return " union all ".join(body.format(c=c) for c in COLUMNS)


WELLS_REGION_SUMMARY_SQL = _long_sql(
    "select region, '{c}' as column_name, count({c}) as count, avg({c}) as mean, stddev_samp({c}) as std, "
    "min({c}) as min, quantile_cont({c}, 0.25) as p25, quantile_cont({c}, 0.5) as p50, "
    "quantile_cont({c}, 0.75) as p75, max({c}) as max from wells group by region")


def wells_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wells(spark, data_dir).groupBy("region", "id").agg(F.count(F.lit(1)).alias("rows")) \
        .filter(F.col("rows") > 1).withColumn("surplus", F.col("rows") - 1)


WELLS_DUPLICATE_IDS_SQL = """
select region, id, count(*) as rows, count(*) - 1 as surplus from wells group by all having count(*) > 1
"""


def wells_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (region, id): the row with the smallest (f0, f1, f2, product)."""
    w = _wells(spark, data_dir)
    return w.groupBy("region", "id").agg(F.min(F.struct(*COLUMNS)).alias("_r")).select("region", "id", "_r.*")


WELLS_DEDUP_SQL = """
select region, id, r.f0, r.f1, r.f2, r.product from (
  select region, id, min({'f0': f0, 'f1': f1, 'f2': f2, 'product': product}) as r from wells group by all)
"""


def linear_fit(wells: DataFrame) -> DataFrame:
    return ols_by_group(wells, "product", FEATURES, ["region"])


def wells_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    fit = linear_fit(_wells(spark, data_dir))
    return fit.select("region", "intercept", *[f"coef_{x}" for x in FEATURES],
                      F.sqrt(F.col("sse") / F.col("n")).alias("rmse"),
                      (1 - F.try_divide(F.col("sse"), F.col("sst"))).alias("r2"),
                      F.col("mean_y").alias("mean_prediction"))


def wells_break_even(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wells(spark, data_dir)
    break_even = BUDGET / WELLS_CHOSEN / REVENUE_PER_UNIT
    stats = w.groupBy("region").agg(F.avg("product").alias("mean_product"),
                                    F.avg((F.col("product") > break_even).cast("double")).alias("share_above"))
    top = top_k_per_group(w.select("region", "product", "id"), ["region"],
                          [("product", False), ("id", True)], WELLS_CHOSEN) \
        .groupBy("region").agg((F.sum("product") * REVENUE_PER_UNIT - BUDGET).alias("top200_profit"))
    return stats.join(top, "region").select("region", "mean_product", F.lit(break_even).alias("break_even"),
                                            "share_above", "top200_profit")


WELLS_BREAK_EVEN_SQL = """
with t as (select region, product, row_number() over (partition by region order by product desc) as r from wells)
select s.region, s.mean_product, 10000000000 / 200 / 450000 as break_even, s.share_above,
  tp.sum_top * 450000 - 10000000000 as top200_profit
from (select region, avg(product) as mean_product, avg((product > 10000000000 / 200 / 450000)::double) as share_above
      from wells group by region) s
join (select region, sum(product) as sum_top from t where r <= 200 group by region) tp using (region)
"""


def wells_polynomial_features(spark: SparkSession, data_dir: str) -> DataFrame:
    w = _wells(spark, data_dir)
    prods = {}
    for i, a in enumerate(FEATURES):
        for b in FEATURES[i:]:
            prods[f"{a}_sq" if a == b else f"{a}_{b}"] = F.col(a) * F.col(b)
    return w.select("region", "id", *FEATURES, *[v.alias(k) for k, v in prods.items()])


WELLS_POLYNOMIAL_FEATURES_SQL = """
select region, id, f0, f1, f2, f0 * f0 as f0_sq, f0 * f1 as f0_f1, f0 * f2 as f0_f2, f1 * f1 as f1_sq,
  f1 * f2 as f1_f2, f2 * f2 as f2_sq from wells
"""


def wells_product_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return histogram(_wells(spark, data_dir), "product", 20, by=["region"]).select("region", "bin", "lo", "hi", "rows")


WELLS_PRODUCT_HISTOGRAM_SQL = """
with r as (select region, min(product) as lo, max(product) as hi from wells where product is not null group by region),
b as (select w.region, case when r.hi = r.lo then 0 else least(floor((w.product - r.lo) / ((r.hi - r.lo) / 20)), 19)
      end::integer as bin from wells w join r using (region) where w.product is not null),
c as (select region, bin, count(*) as rows from b group by all),
g as (select region, lo, hi, unnest(range(0, 20)) as bin from r)
select g.region, g.bin::integer as bin, g.lo + g.bin * ((g.hi - g.lo) / 20) as lo,
  g.lo + (g.bin + 1) * ((g.hi - g.lo) / 20) as hi, coalesce(c.rows, 0) as rows
from g left join c using (region, bin)
"""


def wells_product_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return kde(_wells(spark, data_dir), "product", ["region"], points=200)


WELLS_PRODUCT_DENSITY_SQL = """
with v as (select region, product from wells where product is not null),
g as (select min(product) as lo, max(product) as hi from v),
h as (select region, stddev_samp(product) * pow(count(*), -0.2) as h from v group by region),
p as (select unnest(range(0, 200)) as point)
select v.region, p.point::integer as point, g.lo + p.point * ((g.hi - g.lo) / 199) as x,
  avg(exp(-pow((g.lo + p.point * ((g.hi - g.lo) / 199) - v.product) / h.h, 2) / 2) / sqrt(2 * pi()) / h.h) as density
from v join h using (region), g, p group by all
"""


def wells_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return box_stats(_wells(spark, data_dir), COLUMNS, by=["region"]).select(
        "region", "column_name", "q1", "median", "q3", "iqr", "lower_fence", "upper_fence", "outliers")


WELLS_BOX_STATS_SQL = _long_sql("""
select region, '{c}' as column_name, q1, med as median, q3, q3 - q1 as iqr, q1 - 1.5 * (q3 - q1) as lower_fence,
  q3 + 1.5 * (q3 - q1) as upper_fence, outliers from (
  select w.region, any_value(q.q1) as q1, any_value(q.med) as med, any_value(q.q3) as q3,
    count(*) filter (where w.{c} < q.q1 - 1.5 * (q.q3 - q.q1) or w.{c} > q.q3 + 1.5 * (q.q3 - q.q1)) as outliers
  from wells w join (select region, quantile_cont({c}, 0.25) as q1, quantile_cont({c}, 0.5) as med,
                            quantile_cont({c}, 0.75) as q3 from wells group by region) q using (region)
  group by w.region)""")


def wells_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation_long(_wells(spark, data_dir), COLUMNS, by=["region"]) \
        .withColumn("strength", strength_label(F.col("r")))


WELLS_CORRELATIONS_SQL = " union all ".join(
    f"select region, '{a}' as col_a, '{b}' as col_b, corr({a}, {b}) as r, "
    f"case when abs(corr({a}, {b})) < 0.2 then 'very weak' when abs(corr({a}, {b})) < 0.4 then 'weak' "
    f"when abs(corr({a}, {b})) < 0.6 then 'moderate' when abs(corr({a}, {b})) < 0.8 then 'strong' "
    f"else 'very strong' end as strength from wells group by region"
    for a in COLUMNS for b in COLUMNS if a != b)


def wells_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wells(spark, data_dir).groupBy("region").agg(
        F.regr_slope("product", "f2").alias("slope"), F.regr_intercept("product", "f2").alias("intercept"))


WELLS_TREND_LINES_SQL = """
select region, regr_slope(product, f2) as slope, regr_intercept(product, f2) as intercept from wells group by region
"""


def wells_select_k_best(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    scores = f_regression(_wells(spark, data_dir), "product", FEATURES, ["region"])
    w = Window.partitionBy("region").orderBy(F.desc_nulls_last("f_score"), F.asc("feature"))
    return scores.withColumn("rank", F.row_number().over(w).cast("int")) \
        .withColumn("selected", F.col("rank") <= k)


WELLS_SELECT_K_BEST_SQL = """
with s as (""" + " union all ".join(
    f"select region, '{f}' as feature, corr({f}, product) ^ 2 / (1 - corr({f}, product) ^ 2) * (count(*) - 2) "
    f"as f_score from wells group by region" for f in FEATURES) + """)
select region, feature, f_score, (row_number() over (partition by region order by f_score desc, feature))::integer
  as rank, row_number() over (partition by region order by f_score desc, feature) <= 2 as selected from s
"""


def wells_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return density_grid(_wells(spark, data_dir), "f0", "f1", 30, by=["region"])


WELLS_DENSITY_GRID_SQL = """
with r as (select region, min(f0) as x0, max(f0) as x1, min(f1) as y0, max(f1) as y1 from wells
           where f0 is not null and f1 is not null group by region)
select region,
  (case when x1 = x0 then 0 else least(floor((f0 - x0) / ((x1 - x0) / 30)), 29) end)::integer as bin_f0,
  (case when y1 = y0 then 0 else least(floor((f1 - y0) / ((y1 - y0) / 30)), 29) end)::integer as bin_f1,
  count(*) as rows
from wells join r using (region) where f0 is not null and f1 is not null group by all
"""


# --------------------------------------------------------------------------- bootstrap

def indexed_predictions(wells: DataFrame) -> DataFrame:
    """Wells with the regional linear prediction and a dense 1-based row index per region."""
    pred = predict_linear(wells, linear_fit(wells), FEATURES, ["region"])
    return row_numbers(pred, [F.col(c) for c in ["id", *COLUMNS, "prediction"]], by=["region"], name="idx")


@F.pandas_udf(DoubleType())
def chance_of_choice(place: pd.Series) -> pd.Series:
    """How often a draw of the well at this place (share of wells with a better prediction) is among the chosen:
    the binomial chance that fewer than ``WELLS_CHOSEN`` of the other draws are better."""
    others, better = SAMPLE_SIZE - 1, np.arange(WELLS_CHOSEN)
    ways = np.array([math.lgamma(others + 1) - math.lgamma(k + 1) - math.lgamma(others - k + 1) for k in better])
    p = place.to_numpy()[:, None]
    return pd.Series(np.exp(ways + better * np.log(p) + (others - better) * np.log1p(-p)).sum(axis=1))


def expected_profit(indexed: DataFrame) -> DataFrame:
    """The exact mean profit over all samples that ``bootstrap_profit`` could draw, per region."""
    ranked = row_numbers(indexed, [F.col("prediction").desc(), F.col("idx")], by=["region"], name="place")
    sized = ranked.join(F.broadcast(indexed.groupBy("region").agg(F.max("idx").alias("_n"))), "region")
    share = SAMPLE_SIZE / F.col("_n") * chance_of_choice((F.col("place") - 0.5) / F.col("_n"))
    return sized.groupBy("region").agg((F.sum(share * F.col("product")) * REVENUE_PER_UNIT - BUDGET).alias("mean_profit"))


def bootstrap_profit(wells: DataFrame, samples: int = 1000, draw: int = SAMPLE_SIZE, chosen: int = WELLS_CHOSEN,
                     seed: int = 12345) -> DataFrame:
    """Profit of the ``chosen`` best-predicted wells among ``draw`` wells drawn with
    replacement, over ``samples`` seeded samples per region: mean, 95% interval,
    loss risk and whether the risk stays under 2.5%.

    The draws are regions x samples x draw rows, independent of the table size;
    each is joined to its well through the dense index.
    """
    idx = indexed_predictions(wells)
    sizes = idx.groupBy("region").agg(F.max("idx").alias("_n"))
    draws = sizes.select("region", "_n", F.explode(F.sequence(F.lit(0), F.lit(samples * draw - 1))).alias("_d"))
    draws = draws.select("region", (F.col("_d") / draw).cast("int").alias("sample"), (F.col("_d") % draw).alias("j"),
                         (F.floor(uniform_hash(seed, F.col("region"), F.col("_d")) * F.col("_n")) + 1)
                         .cast("long").alias("idx"))
    picked = draws.join(idx.select("region", "idx", "prediction", "product"), ["region", "idx"])
    w = Window.partitionBy("region", "sample").orderBy(F.desc("prediction"), F.asc("idx"), F.asc("j"))
    top = picked.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= chosen)
    profits = top.groupBy("region", "sample").agg(
        (F.sum("product") * REVENUE_PER_UNIT - BUDGET).alias("profit"))
    spread = profits.groupBy("region").agg(
        F.percentile("profit", 0.025).alias("lower"),
        F.percentile("profit", 0.975).alias("upper"), F.avg((F.col("profit") < 0).cast("double")).alias("loss_risk"))
    return expected_profit(idx).join(spread, "region").withColumn("passes", F.col("loss_risk") < 0.025)


def wells_bootstrap_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_profit(_wells(spark, data_dir))


def bootstrap_rmse(wells: DataFrame, replicates: int = 500, seed: int = 777) -> DataFrame:
    """95% interval of the regional RMSE of the fixed linear predictions under
    resampling, by the Poisson bootstrap: each row gets a seeded Poisson(1)
    weight per replicate, and the weighted sums are added up within batches."""
    errors = indexed_predictions(wells).select("region", seeded_hash(seed, "region", "idx").alias("draw"),
                                               F.pow(F.col("product") - F.col("prediction"), 2).alias("squared"))

    def weighted(rows: pd.DataFrame) -> np.ndarray:
        weights = poisson1_weights(rows["draw"].to_numpy(), replicates)
        return np.hstack([weights * rows["squared"].to_numpy()[:, None], weights])

    is_error = F.col("position") < replicates
    sums = vector_sums(errors.where(F.col("squared").isNotNull()), ["region"], weighted) \
        .groupBy("region", F.col("position") % replicates).agg(
            F.sum(F.when(is_error, F.col("total"))).alias("_sse"), F.sum(F.when(~is_error, F.col("total"))).alias("_w"))
    rmse = sums.select("region", F.sqrt(F.try_divide(F.col("_sse"), F.col("_w"))).alias("rmse"))
    return rmse.groupBy("region").agg(F.percentile("rmse", 0.025).alias("rmse_lower"),
                                      F.percentile("rmse", 0.975).alias("rmse_upper"))


def wells_bootstrap_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap_rmse(_wells(spark, data_dir))
