"""Road-accident jobs over collisions, parties and vehicles.

The three tables are keyed by case and party. Filters are written on the
source columns so they reach the parquet scans, and joins go from the most
filtered side. The at-fault training table is stored once per set of input
files and reused by the model jobs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.operators.impute import fill_cascade, fill_group_median
from tabloop.operators.profile import column_profile, top_values
from tabloop.operators.quantiles import quantiles
from tabloop.session import shared_path
from tabloop.sources.store import input_fingerprint, materialize
from tabloop.sources.tables import PROJECT_TABLES, read_table, register_tables, table_path

# Damage levels of collision_damage, mildest first.
DAMAGE_LEVELS = ["scratch", "small damage", "middle damage", "severe damage", "fatal"]

# Collision columns copied into the at-fault training table.
COLLISION_FEATURES = [
    "weather_1", "road_surface", "lighting", "intersection", "location_type", "pcf_violation_category",
    "type_of_collision", "road_condition_1", "direction", "collision_date", "collision_time",
    "county_city_location", "county_location", "control_device",
]

TIME_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# --------------------------------------------------------------------------- premiums

def premium_group_median_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    parties = read_table(spark, data_dir, "parties").select("id", "party_type", "insurance_premium")
    return fill_group_median(parties, "insurance_premium", ["party_type"], out="premium_filled") \
        .select("id", "party_type", "insurance_premium", "premium_filled")


PREMIUM_GROUP_MEDIAN_FILL_SQL = """
with m as (select party_type, median(insurance_premium) as med from parties
           where party_type is not null group by party_type)
select p.id, p.party_type, p.insurance_premium, coalesce(p.insurance_premium, m.med) as premium_filled
from parties p left join m using (party_type)
"""

CASCADE_KEYS = ["party_type", "party_sobriety", "cellphone_in_use"]


def premium_cascade_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    parties = read_table(spark, data_dir, "parties").select("id", "insurance_premium", *CASCADE_KEYS)
    return fill_cascade(parties, "insurance_premium", CASCADE_KEYS, out="premium_filled") \
        .select("id", "premium_filled", F.col("fill_level").cast("int"))


def _cascade_sql() -> str:
    parts = ["with l0 as (select id, party_type, party_sobriety, cellphone_in_use, insurance_premium as v, "
             "case when insurance_premium is not null then 0 end as lvl from parties)"]
    levels = [CASCADE_KEYS[:n] for n in range(len(CASCADE_KEYS), 0, -1)] + [[]]
    for i, keys in enumerate(levels, start=1):
        if keys:
            notnull = " and ".join(f"{k} is not null" for k in keys)
            on = " and ".join(f"l.{k} = m.{k}" for k in keys)
            parts.append(
                f"m{i} as (select {', '.join(keys)}, median(v) as med from l{i-1} where {notnull} group by all), "
                f"l{i} as (select l.id, l.party_type, l.party_sobriety, l.cellphone_in_use, coalesce(l.v, m.med) as v, "
                f"case when l.v is null and m.med is not null then {i} else l.lvl end as lvl "
                f"from l{i-1} l left join m{i} m on {on})")
        else:
            parts.append(
                f"m{i} as (select median(v) as med from l{i-1}), "
                f"l{i} as (select l.id, l.party_type, l.party_sobriety, l.cellphone_in_use, coalesce(l.v, m.med) as v, "
                f"case when l.v is null and m.med is not null then {i} else l.lvl end as lvl from l{i-1} l, m{i} m)")
    return ",\n".join(parts) + f"\nselect id, v as premium_filled, lvl::integer as fill_level from l{len(levels)}"


PREMIUM_CASCADE_FILL_SQL = _cascade_sql()


# --------------------------------------------------------------------------- collisions

def violation_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    collisions = read_table(spark, data_dir, "collisions").select("pcf_violation_category")
    return top_values(collisions, "pcf_violation_category", k=5)


VIOLATION_TOP_VALUES_SQL = """
with c as (select pcf_violation_category as v, count(*) as n from collisions group by 1),
top as (select v from c where v is not null order by n desc, v limit 5),
lab as (select case when c.v is null then null when c.v in (select v from top) then c.v else 'other' end as value, n
        from c)
select value, sum(n)::bigint as rows, sum(n) / (select count(*) from collisions) as share from lab group by value
"""


def damage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents per year and damage level, wide and zero-filled; a fixed pivot,
    so no extra job discovers the level values."""
    c = read_table(spark, data_dir, "collisions")
    cols = [F.count_if(F.col("collision_damage") == lvl).alias(lvl.replace(" ", "_")) for lvl in DAMAGE_LEVELS]
    return c.groupBy(F.year("collision_date").alias("year")).agg(*cols)


DAMAGE_BY_YEAR_SQL = "select year(collision_date)::integer as year, " + ", ".join(
    f"count(*) filter (where collision_damage = '{lvl}') as {lvl.replace(' ', '_')}" for lvl in DAMAGE_LEVELS
) + " from collisions group by 1"


def crash_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_table(spark, data_dir, "collisions")
    return c.groupBy(F.trunc("collision_date", "month").alias("month")).agg(F.count(F.lit(1)).alias("collisions"))


CRASH_MONTH_COUNTS_SQL = """
select date_trunc('month', collision_date)::date as month, count(*) as collisions from collisions group by 1
"""


def time_parts(col: Column) -> tuple[Column, Column]:
    """Hour and minute of an HH:MM:SS text, both null unless it is a valid time."""
    valid = col.rlike(TIME_PATTERN)
    hour = F.when(valid, F.substring(col, 1, 2).cast("int"))
    minute = F.when(valid, F.substring(col, 4, 2).cast("int"))
    return hour, minute


def crash_hour_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    c = read_table(spark, data_dir, "collisions")
    hour, _ = time_parts(F.col("collision_time"))
    return c.filter(hour.isNotNull()).groupBy(F.weekday("collision_date").alias("weekday"), hour.alias("hour")) \
        .agg(F.count(F.lit(1)).alias("collisions"))


CRASH_HOUR_WEEKDAY_PROFILE_SQL = """
select (isodow(collision_date) - 1)::integer as weekday, substr(collision_time, 1, 2)::integer as hour,
       count(*) as collisions
from collisions where regexp_full_match(collision_time, '([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])')
group by all
"""


def cyclic(col: Column, period: float) -> tuple[Column, Column]:
    """Sine and cosine of 2*pi*x/period."""
    angle = col * (2 * math.pi / period)
    return F.sin(angle), F.cos(angle)


def time_features(collisions: DataFrame) -> DataFrame:
    hour, minute = time_parts(F.col("collision_time"))
    wd = F.weekday("collision_date")
    day = F.dayofmonth("collision_date")
    hs, hc = cyclic(hour, 24)
    ws, wc = cyclic(wd, 7)
    ds, dc = cyclic(day, 31)
    return collisions.select(
        "case_id", F.year("collision_date").alias("year"), F.month("collision_date").alias("month"),
        day.alias("day"), wd.alias("weekday"), hour.alias("hour"), minute.alias("minute"),
        hs.alias("hour_sin"), hc.alias("hour_cos"), ws.alias("weekday_sin"), wc.alias("weekday_cos"),
        ds.alias("day_sin"), dc.alias("day_cos"))


def crash_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_features(read_table(spark, data_dir, "collisions"))


CRASH_TIME_FEATURES_SQL = """
with t as (select case_id, collision_date as d,
  case when regexp_full_match(collision_time, '([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])')
       then substr(collision_time, 1, 2)::integer end as hour,
  case when regexp_full_match(collision_time, '([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])')
       then substr(collision_time, 4, 2)::integer end as minute
  from collisions)
select case_id, year(d)::integer as year, month(d)::integer as month, day(d)::integer as day,
  (isodow(d) - 1)::integer as weekday, hour, minute,
  sin(2 * pi() * hour / 24) as hour_sin, cos(2 * pi() * hour / 24) as hour_cos,
  sin(2 * pi() * (isodow(d) - 1) / 7) as weekday_sin, cos(2 * pi() * (isodow(d) - 1) / 7) as weekday_cos,
  sin(2 * pi() * day(d) / 31) as day_sin, cos(2 * pi() * day(d) / 31) as day_cos
from t
"""


# --------------------------------------------------------------------------- parties

def fault_rate_by_sobriety(spark: SparkSession, data_dir: str) -> DataFrame:
    p = read_table(spark, data_dir, "parties").filter(F.col("party_sobriety").isNotNull())
    return p.groupBy("party_sobriety").agg(
        F.count(F.lit(1)).alias("parties"), F.count_if(F.col("at_fault") == 1).alias("at_fault_count")) \
        .withColumn("fault_rate", F.bround(F.col("at_fault_count") / F.col("parties"), 3) * 100)


FAULT_RATE_BY_SOBRIETY_SQL = """
select party_sobriety, count(*) as parties, count(*) filter (where at_fault = 1) as at_fault_count,
       round_even(count(*) filter (where at_fault = 1) / count(*), 3) * 100 as fault_rate
from parties where party_sobriety is not null group by party_sobriety
"""


def top_county_premiums(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    c, p = _tables(spark, data_dir, "collisions", "parties")
    joined = p.select("case_id", "insurance_premium").join(
        c.select("case_id", "county_location").filter(F.col("county_location").isNotNull()), "case_id")
    top = joined.groupBy("county_location").agg(F.count(F.lit(1)).alias("parties")) \
        .orderBy(F.desc("parties"), F.asc("county_location")).limit(k)
    chosen = joined.join(F.broadcast(top.select("county_location")), "county_location")
    medians = quantiles(chosen, "insurance_premium", [0.5], ["county_location"]).withColumnRenamed("q0", "median_premium")
    return top.join(medians, "county_location", "left").select("county_location", "parties", "median_premium")


TOP_COUNTY_PREMIUMS_SQL = """
select c.county_location, count(*) as parties, median(p.insurance_premium) as median_premium
from parties p join collisions c using (case_id) where c.county_location is not null
group by 1 order by parties desc, county_location limit 10
"""


# --------------------------------------------------------------------------- joined table

def joined_parties(collisions: DataFrame, parties: DataFrame, vehicles: DataFrame,
                   collision_filter: Column | None = None, party_filter: Column | None = None,
                   vehicle_filter: Column | None = None) -> DataFrame:
    """Collisions x parties x vehicles on case and (case, party number), filters
    applied to each source before the joins."""
    c = collisions if collision_filter is None else collisions.filter(collision_filter)
    p = parties if party_filter is None else parties.filter(party_filter)
    v = vehicles if vehicle_filter is None else vehicles.filter(vehicle_filter)
    v = v.select("case_id", "party_number", F.col("id").alias("vehicle_id"), "vehicle_type", "vehicle_age",
                 "vehicle_transmission")
    p = p.select("case_id", "party_number", "at_fault", "party_sobriety", "cellphone_in_use", "insurance_premium")
    pv = p.join(v, ["case_id", "party_number"])
    return c.select("case_id", *COLLISION_FEATURES).join(pv, "case_id")


PARTY_DATASET_COLUMNS = ["case_id", "party_number", "vehicle_id", *COLLISION_FEATURES, "at_fault", "party_sobriety",
                         "cellphone_in_use", "insurance_premium", "vehicle_type", "vehicle_age",
                         "vehicle_transmission"]


def party_dataset(collisions: DataFrame, parties: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Cars in accidents strictly between 2008-12-31 and 2012-12-31 with damage
    beyond a scratch and vehicles under 11 years."""
    joined = joined_parties(
        collisions, parties, vehicles,
        collision_filter=(F.col("collision_date") > F.lit("2008-12-31").cast("date"))
        & (F.col("collision_date") < F.lit("2012-12-31").cast("date"))
        & F.col("collision_damage").isNotNull() & (F.col("collision_damage") != "scratch"),
        party_filter=F.col("party_type") == "car",
        vehicle_filter=F.col("vehicle_age") < 11)
    return joined.select(*PARTY_DATASET_COLUMNS)


def crash_party_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The at-fault training table, written once per set of input files and read back."""
    names = ["collisions", "parties", "vehicles"]
    fingerprint = input_fingerprint(spark, [table_path(data_dir, n) for n in names], {"job": "crash_party_dataset"})
    c, p, v = _tables(spark, data_dir, *names)
    return materialize(spark, lambda: party_dataset(c, p, v), shared_path(spark, "crash_party_dataset", fingerprint))


CRASH_PARTY_DATASET_SQL = """
select c.case_id, p.party_number, v.id as vehicle_id, """ + ", ".join(f"c.{x}" for x in COLLISION_FEATURES) + """,
  p.at_fault, p.party_sobriety, p.cellphone_in_use, p.insurance_premium, v.vehicle_type, v.vehicle_age,
  v.vehicle_transmission
from collisions c join parties p on p.case_id = c.case_id
join vehicles v on v.case_id = c.case_id and v.party_number = p.party_number
where c.collision_date > date '2008-12-31' and c.collision_date < date '2012-12-31'
  and c.collision_damage is not null and c.collision_damage <> 'scratch' and p.party_type = 'car'
  and v.vehicle_age < 11
"""


def fault_counts_by_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joined party rows before May 2012 by weather and by vehicle age, split by
    fault. Both groupings come from one exploded pass and one aggregation."""
    c, p, v = _tables(spark, data_dir, "collisions", "parties", "vehicles")
    joined = joined_parties(c, p, v, collision_filter=F.col("collision_date") < F.lit("2012-05-01").cast("date"))
    factors = F.array(
        F.struct(F.lit("weather_1").alias("factor"), F.col("weather_1").alias("value")),
        F.struct(F.lit("vehicle_age").alias("factor"), F.col("vehicle_age").cast("string").alias("value")))
    return joined.select("at_fault", F.inline(factors)).groupBy("factor", "value", "at_fault") \
        .agg(F.count(F.lit(1)).alias("rows")).select("factor", "value", "at_fault", "rows")


FAULT_COUNTS_BY_FACTOR_SQL = """
with j as (select c.weather_1, v.vehicle_age, p.at_fault
  from collisions c join parties p on p.case_id = c.case_id
  join vehicles v on v.case_id = c.case_id and v.party_number = p.party_number
  where c.collision_date < date '2012-05-01')
select 'weather_1' as factor, weather_1 as value, at_fault, count(*) as rows from j group by all
union all
select 'vehicle_age', vehicle_age::varchar, at_fault, count(*) from j group by all
"""


def binary_scores(df: DataFrame, label: str, prediction: Column) -> list[Column]:
    """Accuracy, and precision, recall and F1 of class 1; zero denominators give 0."""
    y, p = F.col(label), prediction
    tp = F.count_if((y == 1) & (p == 1))
    fp = F.count_if((y != 1) & (p == 1))
    fn = F.count_if((y == 1) & (p != 1))
    n = F.count(F.lit(1))
    prec = F.coalesce(F.try_divide(tp, tp + fp), F.lit(0.0))
    rec = F.coalesce(F.try_divide(tp, tp + fn), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * tp, 2 * tp + fp + fn), F.lit(0.0))
    acc = F.coalesce(F.try_divide(F.count_if(y == p), n), F.lit(0.0))
    return [acc.cast("double").alias("accuracy"), prec.cast("double").alias("precision"),
            rec.cast("double").alias("recall"), f1.cast("double").alias("f1")]


def constant_baselines(df: DataFrame, label: str) -> DataFrame:
    """Scores of predicting the majority label (ties to 0) and of always predicting 1."""
    majority = df.select(F.when(F.count_if(F.col(label) == 1) > F.count_if(F.col(label) == 0), 1)
                         .otherwise(0).alias("m")).scalar()
    most = df.agg(*binary_scores(df, label, majority)).withColumn("strategy", F.lit("most_frequent"))
    pos = df.agg(*binary_scores(df, label, F.lit(1))).withColumn("strategy", F.lit("always_positive"))
    cols = ["strategy", "accuracy", "precision", "recall", "f1"]
    return most.select(*cols).unionByName(pos.select(*cols))


def crash_fault_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    return constant_baselines(crash_party_dataset(spark, data_dir), "at_fault")


CRASH_FAULT_BASELINES_SQL = "with d as (" + CRASH_PARTY_DATASET_SQL + """),
m as (select case when count(*) filter (where at_fault = 1) > count(*) filter (where at_fault = 0) then 1 else 0 end
      as maj from d),
s as (select 'most_frequent' as strategy, at_fault as y, m.maj as p from d, m
      union all select 'always_positive', at_fault, 1 from d)
select strategy,
  coalesce(count(*) filter (where y = p) / count(*), 0.0) as accuracy,
  coalesce(count(*) filter (where y = 1 and p = 1) / nullif(count(*) filter (where p = 1), 0), 0.0) as precision,
  coalesce(count(*) filter (where y = 1 and p = 1) / nullif(count(*) filter (where y = 1), 0), 0.0) as recall,
  coalesce(2 * count(*) filter (where y = 1 and p = 1) /
    nullif(2 * count(*) filter (where y = 1 and p = 1) + count(*) filter (where y <> 1 and p = 1)
           + count(*) filter (where y = 1 and p <> 1), 0), 0.0) as f1
from s group by strategy
"""


# --------------------------------------------------------------------------- catalogue

def table_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table of the catalogue with each column's type, rows, non-null and distinct counts."""
    names = register_tables(spark, data_dir, PROJECT_TABLES)
    parts = []
    for name in names:
        types = {c.name: c.dataType for c in spark.catalog.listColumns(name)}
        parts.append(column_profile(spark.table(name), name, types))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
