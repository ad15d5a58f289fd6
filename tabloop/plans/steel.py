"""Steel-furnace jobs: arc heating, temperature probes and bulk additions per heat.

Heats are small groups (a dozen arcs, a handful of probes), so per-heat windows
and aggregates are bounded. The three sources are reduced to one row per heat
before they are joined into the training table, which is stored and reused.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloop.operators.profile import row_totals, safe_corr, sparse_columns
from tabloop.operators.quantiles import quantiles
from tabloop.session import shared_path
from tabloop.sources.store import input_fingerprint, materialize
from tabloop.sources.tables import BULK_COLUMNS, read_table, table_path

VALID_TEMPERATURE = 1500.0


# --------------------------------------------------------------------------- arcs

def repair_arcs(arcs: DataFrame) -> DataFrame:
    """Negative reactive power becomes active power x (mean active / mean reactive - 1);
    adds duration, apparent power, power ratio, energy, power factor and arc number."""
    ratio = arcs.select((F.avg("active_power") / F.avg("reactive_power") - 1).alias("k")).scalar()
    fixed = F.when(F.col("reactive_power") < 0, F.col("active_power") * ratio).otherwise(F.col("reactive_power"))
    duration = F.timestamp_diff("MICROSECOND", F.col("arc_begin"), F.col("arc_end")) / 1e6
    out = arcs.withColumn("reactive_power_fixed", fixed).withColumn("duration_sec", duration.cast("double"))
    power_ratio = F.try_divide(F.col("reactive_power_fixed"), F.col("active_power"))
    return out.select(
        "heat_key", "arc_begin",
        F.row_number().over(Window.partitionBy("heat_key").orderBy("arc_begin")).cast("int").alias("arc_number"),
        "duration_sec", "active_power", "reactive_power_fixed",
        F.hypot("active_power", "reactive_power_fixed").alias("apparent_power"),
        power_ratio.alias("power_ratio"),
        (F.col("active_power") * F.col("duration_sec")).alias("energy"),
        (1 / F.sqrt(1 + F.pow(power_ratio, 2))).alias("cos_phi"))


def arc_power_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_arcs(read_table(spark, data_dir, "arc_heating"))


_ARC_CTE = """
with k as (select avg(active_power) / avg(reactive_power) - 1 as k from arc_heating),
a as (select heat_key, arc_begin, active_power,
        case when reactive_power < 0 then active_power * k.k else reactive_power end as rp,
        (epoch_us(arc_end) - epoch_us(arc_begin)) / 1e6 as dur
      from arc_heating, k)
"""

ARC_POWER_REPAIR_SQL = _ARC_CTE + """
select heat_key, arc_begin, (row_number() over (partition by heat_key order by arc_begin))::integer as arc_number,
  dur as duration_sec, active_power, rp as reactive_power_fixed, sqrt(active_power ^ 2 + rp ^ 2) as apparent_power,
  rp / nullif(active_power, 0) as power_ratio, active_power * dur as energy,
  1 / sqrt(1 + (rp / nullif(active_power, 0)) ^ 2) as cos_phi
from a
"""


def arc_summary(arcs: DataFrame) -> DataFrame:
    r = repair_arcs(arcs)
    return r.groupBy("heat_key").agg(
        F.count(F.lit(1)).alias("arc_count"), F.sum("duration_sec").alias("total_duration_sec"),
        F.avg("duration_sec").alias("mean_duration_sec"), F.max("duration_sec").alias("max_duration_sec"),
        F.avg("active_power").alias("mean_active_power"), F.max("active_power").alias("max_active_power"),
        F.avg("reactive_power_fixed").alias("mean_reactive_power"))


def heat_arc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return arc_summary(read_table(spark, data_dir, "arc_heating"))


HEAT_ARC_SUMMARY_SQL = _ARC_CTE + """
select heat_key, count(*) as arc_count, sum(dur) as total_duration_sec, avg(dur) as mean_duration_sec,
  max(dur) as max_duration_sec, avg(active_power) as mean_active_power, max(active_power) as max_active_power,
  avg(rp) as mean_reactive_power
from a group by heat_key
"""


def heats_missing_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    arcs = read_table(spark, data_dir, "arc_heating")
    bulk = read_table(spark, data_dir, "bulk_additions").select("heat_key")
    return arcs.join(bulk, "heat_key", "left_anti").groupBy("heat_key").agg(F.count(F.lit(1)).alias("arcs"))


HEATS_MISSING_BULK_SQL = """
select heat_key, count(*) as arcs from arc_heating
where heat_key not in (select heat_key from bulk_additions) group by heat_key
"""


# --------------------------------------------------------------------------- temperatures

def temperature_targets(temps: DataFrame, floor: float = VALID_TEMPERATURE) -> DataFrame:
    """First and last valid reading per heat, for heats with at least two valid readings."""
    valid = temps.filter(F.col("temperature") >= floor)
    return valid.groupBy("heat_key").agg(
        F.count(F.lit(1)).alias("_n"), F.min("measured_at").alias("first_time"),
        F.max("measured_at").alias("last_time"),
        F.min_by("temperature", "measured_at").alias("start_temp"),
        F.max_by("temperature", "measured_at").alias("final_temp")) \
        .filter(F.col("_n") >= 2).drop("_n")


def heat_temperature_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return temperature_targets(read_table(spark, data_dir, "heat_temperatures"))


HEAT_TEMPERATURE_TARGETS_SQL = """
select heat_key, min(measured_at) as first_time, max(measured_at) as last_time,
  arg_min(temperature, measured_at) as start_temp, arg_max(temperature, measured_at) as final_temp
from heat_temperatures where temperature >= 1500 group by heat_key having count(*) >= 2
"""


# --------------------------------------------------------------------------- bulk

def bulk_with_totals(bulk: DataFrame) -> DataFrame:
    total, count = row_totals(BULK_COLUMNS)
    return bulk.withColumn("bulk_total", total).withColumn("bulk_count", count.cast("int"))


def bulk_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return bulk_with_totals(read_table(spark, data_dir, "bulk_additions")).select("heat_key", "bulk_total", "bulk_count")


BULK_TOTALS_SQL = "select heat_key, " + " + ".join(f"coalesce({c}, 0)" for c in BULK_COLUMNS) + \
    "::double as bulk_total, (" + " + ".join(f"({c} is not null)::integer" for c in BULK_COLUMNS) + \
    ")::integer as bulk_count from bulk_additions"


def bulk_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return sparse_columns(read_table(spark, data_dir, "bulk_additions"), BULK_COLUMNS, max_missing=0.4)


BULK_SPARSE_COLUMNS_SQL = " union all ".join(
    f"select '{c}' as column_name, count(*) filter (where {c} is null) / count(*) as missing_share, "
    f"count(*) filter (where {c} is null) / count(*) <= 0.4 as kept from bulk_additions" for c in BULK_COLUMNS)


def bulk_usage_long(spark: SparkSession, data_dir: str) -> DataFrame:
    bulk = read_table(spark, data_dir, "bulk_additions")
    return bulk.unpivot("heat_key", BULK_COLUMNS, "material", "volume").filter(F.col("volume") > 0)


BULK_USAGE_LONG_SQL = """
select heat_key, material, volume from (unpivot bulk_additions on """ + ", ".join(BULK_COLUMNS) + """
  into name material value volume) where volume > 0
"""


# --------------------------------------------------------------------------- per-heat table

FEATURE_COLUMNS = ["start_temp", "final_temp", "arc_count", "total_duration_sec", "mean_duration_sec",
                   "max_duration_sec", "mean_active_power", "max_active_power", "mean_reactive_power",
                   *BULK_COLUMNS, "bulk_total", "bulk_count"]


def heat_table(temps: DataFrame, arcs: DataFrame, bulk: DataFrame) -> DataFrame:
    """One row per heat present in all three sources; bulk volumes null as 0."""
    targets = temperature_targets(temps).select("heat_key", "start_temp", "final_temp")
    b = bulk_with_totals(bulk).withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in BULK_COLUMNS})
    return targets.join(arc_summary(arcs), "heat_key").join(b, "heat_key").select("heat_key", *FEATURE_COLUMNS)


def heat_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-heat training table, written once per set of input files and read back."""
    names = ["heat_temperatures", "arc_heating", "bulk_additions"]
    fingerprint = input_fingerprint(spark, [table_path(data_dir, n) for n in names], {"job": "heat_features"})
    t, a, b = [read_table(spark, data_dir, n) for n in names]
    return materialize(spark, lambda: heat_table(t, a, b), shared_path(spark, "heat_features", fingerprint))


HEAT_FEATURES_SQL = "with t as (" + HEAT_TEMPERATURE_TARGETS_SQL + "), s as (" + HEAT_ARC_SUMMARY_SQL + """)
select heat_key, t.start_temp, t.final_temp, s.arc_count, s.total_duration_sec, s.mean_duration_sec,
  s.max_duration_sec, s.mean_active_power, s.max_active_power, s.mean_reactive_power, """ + \
    ", ".join(f"coalesce(b.{c}, 0.0) as {c}" for c in BULK_COLUMNS) + ", " + \
    " + ".join(f"coalesce(b.{c}, 0)" for c in BULK_COLUMNS) + "::double as bulk_total, (" + \
    " + ".join(f"(b.{c} is not null)::integer" for c in BULK_COLUMNS) + """)::integer as bulk_count
from t join s using (heat_key) join bulk_additions b using (heat_key)
"""


def skewness_report(df: DataFrame, cols: list[str], limit: float = 1.0) -> DataFrame:
    """Population skewness of each column and whether it gets a log1p companion."""
    row = df.agg(*[F.skewness(c).alias(f"_s{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_s{i}").alias("skewness")) for i, c in enumerate(cols)]
    return row.select(F.inline(F.array(*entries))) \
        .withColumn("logged", F.coalesce(F.abs("skewness") > limit, F.lit(False)))


def log_skewed(df: DataFrame, cols: list[str], limit: float = 1.0) -> DataFrame:
    """Add ``log1p_<col>`` for every column whose absolute skewness exceeds ``limit``."""
    rep = skewness_report(df, cols, limit).filter("logged").select("column_name").collect()
    return df.withColumns({f"log1p_{r.column_name}": F.log1p(r.column_name) for r in rep})


def heat_skewed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return skewness_report(heat_features(spark, data_dir), FEATURE_COLUMNS)


def _skew_sql() -> str:
    hf = "with hf as (" + HEAT_FEATURES_SQL + ")\n"
    parts = []
    for c in FEATURE_COLUMNS:
        parts.append(
            f"select '{c}' as column_name, case when m2 = 0 then null else m3 / pow(m2, 1.5) end as skewness "
            f"from (select avg(pow(x - mu, 3)) as m3, avg(pow(x - mu, 2)) as m2 from "
            f"(select {c}::double as x, avg({c}) over () as mu from hf where {c} is not null))")
    return hf + "select column_name, skewness, coalesce(abs(skewness) > 1, false) as logged from (" + \
        " union all ".join(parts) + ")"


HEAT_SKEWED_COLUMNS_SQL = _skew_sql()

MODEL_FEATURES = [c for c in FEATURE_COLUMNS if c != "final_temp"]


def correlated_pairs(df: DataFrame, cols: list[str], limit: float = 0.9) -> DataFrame:
    """Pairs (earlier, later) with |Pearson r| above ``limit``; the later column is the one to drop."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    row = df.agg(*[safe_corr(a, b).alias(f"_r{i}") for i, (a, b) in enumerate(pairs)])
    entries = [F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), F.col(f"_r{i}").alias("r"))
               for i, (a, b) in enumerate(pairs)]
    return row.select(F.inline(F.array(*entries))).filter(F.abs("r") > limit) \
        .withColumn("drop", F.col("col_b"))


def heat_correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlated_pairs(heat_features(spark, data_dir), MODEL_FEATURES)


def _corr_sql() -> str:
    cols = MODEL_FEATURES
    parts = [f"select '{a}' as col_a, '{b}' as col_b, corr({a}, {b}) as r from hf"
             for i, a in enumerate(cols) for b in cols[i + 1:]]
    return "with hf as (" + HEAT_FEATURES_SQL + ")\nselect col_a, col_b, r, col_b as drop from (" + \
        " union all ".join(parts) + ") where not isnan(r) and abs(r) > 0.9"


HEAT_CORRELATED_PAIRS_SQL = _corr_sql()


# --------------------------------------------------------------------------- VIF

def centered_gram(df: DataFrame, cols: list[str]) -> tuple[np.ndarray, int]:
    """Centred cross-product matrix of ``cols`` over rows with no nulls, by two
    aggregations (means, then centred products); only p x p numbers reach the driver."""
    clean = df.select(*[F.col(c).cast("double") for c in cols]).dropna()
    means = clean.agg(*[F.avg(c).alias(c) for c in cols]).first()
    centred = clean.select(*[(F.col(c) - F.lit(means[c])).alias(c) for c in cols])
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    row = centred.agg(F.count(F.lit(1)).alias("_n"),
                      *[F.sum(F.col(cols[i]) * F.col(cols[j])).alias(f"_g{k}") for k, (i, j) in enumerate(pairs)]).first()
    gram = np.zeros((len(cols), len(cols)))
    for k, (i, j) in enumerate(pairs):
        gram[i, j] = gram[j, i] = row[f"_g{k}"] or 0.0
    return gram, int(row["_n"])


def vif_from_gram(gram: np.ndarray, idx: list[int], tol: float = 1e-10) -> list[float]:
    """VIF of each column in ``idx`` regressed (with intercept) on the others; inf for a perfect fit."""
    out = []
    for j in idx:
        others = [k for k in idx if k != j]
        sjj = gram[j, j]
        if not others:
            out.append(1.0)
            continue
        soo = gram[np.ix_(others, others)]
        soj = gram[others, j]
        beta, *_ = np.linalg.lstsq(soo, soj, rcond=None)
        resid = sjj - soj @ beta
        out.append(float("inf") if resid <= tol * sjj else float(sjj / resid))
    return out


def vif_pruning_steps(gram: np.ndarray, cols: list[str], limit: float = 10.0) -> list[tuple[int, str, float | None]]:
    """Drop the largest VIF (ties to the later column) until all are at most ``limit``."""
    idx = [i for i in range(len(cols)) if gram[i, i] > 0]
    steps = []
    while len(idx) > 1:
        vifs = vif_from_gram(gram, idx)
        worst = max(range(len(idx)), key=lambda k: (vifs[k], k))
        if vifs[worst] <= limit:
            break
        v = vifs[worst]
        steps.append((len(steps) + 1, cols[idx[worst]], None if np.isinf(v) else v))
        idx.pop(worst)
    return steps


def heat_vif_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    hf = heat_features(spark, data_dir)
    gram, _ = centered_gram(hf, MODEL_FEATURES)
    steps = vif_pruning_steps(gram, MODEL_FEATURES)
    return spark.createDataFrame(steps, "step int, column_name string, vif double")


# --------------------------------------------------------------------------- decile bins

def quantile_bins(df: DataFrame, col: str, target: str, q: int = 10) -> DataFrame:
    """Statistics of ``target`` per quantile bin of ``col``: edges at 0, 1/q, ..., 1
    (exact, interpolated), repeated edges dropped, bins right-closed with the
    first also holding its lower edge."""
    probs = [i / q for i in range(q + 1)]
    # q + 1 numbers: the edges are sized by the parameter, not by the data
    row = quantiles(df, col, probs).first()
    values = sorted({v for v in row if v is not None}) if row is not None else []
    edges = F.array(*[F.lit(float(v)) for v in values])
    below = F.size(F.filter(edges, lambda e: e < F.col(col)))
    binned = df.filter(F.col(col).isNotNull()).withColumn("bin", F.greatest(below - 1, F.lit(0)).cast("int")) \
        .withColumn("_edges", edges)
    stats = binned.groupBy("bin").agg(
        F.first(F.get("_edges", F.col("bin"))).alias("lo"), F.first(F.get("_edges", F.col("bin") + 1)).alias("hi"),
        F.count(F.lit(1)).alias("heats"), F.avg(target).alias(f"mean_{target}"), F.sum(target).alias(f"sum_{target}"))
    medians = quantiles(binned, target, [0.5], ["bin"]).withColumnRenamed("q0", f"median_{target}")
    return stats.join(medians, "bin", "left").select("bin", "lo", "hi", "heats", f"mean_{target}",
                                                     f"median_{target}", f"sum_{target}")


def temperature_by_duration_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantile_bins(heat_features(spark, data_dir), "total_duration_sec", "final_temp")


TEMPERATURE_BY_DURATION_DECILE_SQL = "with hf as (" + HEAT_FEATURES_SQL + """),
e as (select list_sort(list_distinct(quantile_cont(total_duration_sec, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0])))
      as edges from hf),
b as (select hf.*, greatest(len(list_filter(e.edges, lambda x: x < hf.total_duration_sec)) - 1, 0) as bin, e.edges
      from hf, e)
select bin::integer as bin, any_value(edges[bin + 1]) as lo, any_value(edges[bin + 2]) as hi, count(*) as heats,
  avg(final_temp) as mean_final_temp, median(final_temp) as median_final_temp, sum(final_temp) as sum_final_temp
from b group by bin
"""
