"""Flat listings: repair of names, gaps and impossible values, drivers of the price and speed of sale.

A listing's missing values come from ever wider groups: flats of the same kind of place, of the same place, or all flats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.functions.features import keyword_category, split_type_and_name
from tabloop.operators.group_join import join_groups
from tabloop.operators.impute import fill_group_median, fill_statistic, group_medians
from tabloop.operators.quantiles import quantiles
from tabloop.sources.tables import read_table

# How the words before a place's name begin, and the kind of place that this means.
PLACE_TYPES = [("город", "город"), ("поселок", "поселок"), ("посёлок", "поселок"), ("деревня", "деревня"), ("село", "село"), ("садов", "сад")]
UNKNOWN = "неизвестно"
LOWEST_CEILING, HIGHEST_CEILING, FAULTY_CEILING = 2.0, 9.0, 10.0
PRICE_IN_THOUSANDS = 12190
DAYS = {"very_fast": 1, "fast": 45, "normal": 124, "slow": 390}  # the most days on offer of each speed of sale


def place(name: Column) -> dict[str, Column]:
    """locality_type and locality of a full name such as ``деревня Старая``."""
    kind, locality = split_type_and_name(name)
    found = F.when(kind.isNull(), "город").otherwise(keyword_category(kind, PLACE_TYPES, UNKNOWN, prefix=True))
    return {"locality_type": F.when(name.isNull(), UNKNOWN).otherwise(found), "locality": F.when(name.isNull(), UNKNOWN).otherwise(F.coalesce(locality, name))}


def repair_listings(flats: DataFrame) -> DataFrame:
    """The listings with filled gaps, then corrected ceilings, rooms and prices; columns that need no repair stay."""
    rows = flats.withColumns(place(F.col("locality_name"))).withColumn("floors_total", F.col("floors_total").cast("double"))
    rows = fill_group_median(rows, "ceiling_height", ["locality_type"])
    rows = fill_group_median(rows, "floors_total", ["locality_type", "locality"])
    rows = fill_statistic(fill_group_median(rows, "citycenters_nearest", ["locality"]), "citycenters_nearest", "max", of=flats)
    usual = group_medians(rows, "ceiling_height", ["locality"], name="usual")
    tenth = F.col("ceiling_height") / 10
    ceiling = (F.when(F.col("ceiling_height") < LOWEST_CEILING, F.col("usual"))
               .when(F.col("ceiling_height") > HIGHEST_CEILING, F.when(tenth == FAULTY_CEILING, F.col("usual")).otherwise(tenth))
               .otherwise(F.col("ceiling_height")))
    return join_groups(rows, usual, ["locality"], "left").withColumns({
        "ceiling_height": ceiling, "rooms": F.when(F.col("rooms") == 0, 1).otherwise(F.col("rooms")),
        "last_price": F.when(F.col("last_price") == PRICE_IN_THOUSANDS, PRICE_IN_THOUSANDS * 1000.0).otherwise(F.col("last_price"))}).drop("usual")


def flat_listing_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return repair_listings(read_table(spark, data_dir, "flats")).select(
        "listing_id", "locality_type", "locality", "rooms", "last_price", "floors_total", "ceiling_height", "citycenters_nearest")


_PLACE_SQL = r"""
with named as (
  select *, regexp_extract(locality_name, '(?s)^(\s*(?:[^\p{Lu}\s]\S*\s+)*)\p{Lu}', 1) as before, regexp_matches(locality_name, '(^|\s)\p{Lu}') as has_name
  from flats),
placed as (
  select *, case when locality_name is null then 'неизвестно' when has_name then substr(locality_name, length(before) + 1) else locality_name end as locality,
    case when has_name then trim(before) else trim(locality_name) end as kind
  from named),
typed as (
  select *, case when locality_name is null then 'неизвестно' when kind = '' or kind like 'город%' then 'город'
      when kind like 'поселок%' or kind like 'посёлок%' then 'поселок' when kind like 'деревня%' then 'деревня' when kind like 'село%' then 'село'
      when kind like 'садов%' then 'сад' else 'неизвестно' end as locality_type
  from placed)
"""

_REPAIR_SQL = _PLACE_SQL + r""",
filled as (
  select * replace (
    coalesce(ceiling_height, median(ceiling_height) over (partition by locality_type)) as ceiling_height,
    coalesce(floors_total::double, median(floors_total) over (partition by locality_type, locality)) as floors_total,
    coalesce(citycenters_nearest, median(citycenters_nearest) over (partition by locality), max(citycenters_nearest) over ()) as citycenters_nearest)
  from typed),
usual as (select *, median(ceiling_height) over (partition by locality) as m from filled),
repaired as (
  select listing_id, locality_type, locality, case when rooms = 0 then 1 else rooms end as rooms,
    case when last_price = 12190 then 12190000 else last_price end as last_price, floors_total,
    case when ceiling_height < 2 then m when ceiling_height > 9 then case when ceiling_height / 10 = 10 then m else ceiling_height / 10 end
      else ceiling_height end as ceiling_height, citycenters_nearest, floor, total_area
  from usual)
"""

FLAT_LISTING_REPAIR_SQL = _REPAIR_SQL + "select * exclude (floor, total_area) from repaired"


def price_drivers(listings: DataFrame) -> DataFrame:
    """Listings, median price per square metre and median ceiling by rooms, kind of floor and kilometres to the centre."""
    distance = F.col("citycenters_nearest")
    km = F.ceil(distance / 1000)
    km = F.greatest(F.lit(1), F.when(distance > km * 1000, km + 1).otherwise(km))
    floor_type = F.when(F.col("floor") == 1, "первый").when(F.col("floor") == F.col("floors_total"), "последний").otherwise("другой")
    measures = F.explode(F.array(F.struct(F.lit("price").alias("measure"), (F.col("last_price") / F.col("total_area")).alias("value")),
                                 F.struct(F.lit("ceiling").alias("measure"), F.col("ceiling_height").alias("value"))))
    keys = ["rooms", "floor_type", "km_band"]
    values = listings.where("total_area > 0").select(
        "rooms", floor_type.alias("floor_type"), F.when(distance.isNotNull(), km).cast("int").alias("km_band"), measures.alias("of")).select(*keys, "of.*")
    medians = quantiles(values, "value", [0.5], [*keys, "measure"])
    # keys may be null, so the counts meet the medians in one grouping, not in a join
    found = medians.unionByName(values.where("measure = 'price'").groupBy(*keys).agg(F.count("*").alias("listings")), allowMissingColumns=True)
    return found.groupBy(*keys).agg(
        F.max("listings").alias("listings"), F.max(F.when(F.col("measure") == "price", F.col("q0"))).alias("median_price_m2"),
        F.max(F.when(F.col("measure") == "ceiling", F.col("q0"))).alias("median_ceiling"))


def flat_price_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_drivers(repair_listings(read_table(spark, data_dir, "flats")))


FLAT_PRICE_DRIVERS_SQL = _REPAIR_SQL + """
select rooms, case when floor = 1 then 'первый' when floor = floors_total then 'последний' else 'другой' end as floor_type,
  greatest(1, ceil(citycenters_nearest / 1000))::int + case when citycenters_nearest is null then null else 0 end as km_band,
  count(*) as listings, median(last_price / total_area) as median_price_m2, median(ceiling_height) as median_ceiling
from repaired where total_area > 0 group by all
"""


def sale_speed(flats: DataFrame) -> DataFrame:
    """Median days on offer and the number of flats sold at each speed, by place. Unsold flats count as the slowest."""
    keys = ["locality_type", "locality"]
    rows = flats.select(*(column.alias(name) for name, column in place(F.col("locality_name")).items()), "days_exposition")
    rows = fill_statistic(rows.withColumn("days", F.col("days_exposition")), "days", "max")
    bounds = [None, *DAYS.values(), None]
    counts = [F.count_if((F.lit(True) if low is None else F.coalesce(F.col("days") > low, F.lit(high is None))) & (F.lit(True) if high is None else F.col("days") <= high)).alias(name)
              for name, low, high in zip([*DAYS, "very_slow"], bounds, bounds[1:])]
    speeds = rows.groupBy(*keys).agg(F.count("*").alias("listings"), F.count_if(F.col("days_exposition").isNull()).alias("unsold"), *counts)
    medians = quantiles(rows, "days", [0.5], keys).withColumnRenamed("q0", "median_days")
    return speeds.join(medians, keys).select(*keys, "listings", "unsold", "median_days", *DAYS, "very_slow")


def flat_sale_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return sale_speed(read_table(spark, data_dir, "flats"))


FLAT_SALE_SPEED_SQL = _PLACE_SQL + """
select locality_type, locality, count(*) as listings, count(*) filter (days_exposition is null) as unsold, median(days) as median_days,
  count(*) filter (days <= 1) as very_fast, count(*) filter (days > 1 and days <= 45) as fast, count(*) filter (days > 45 and days <= 124) as normal,
  count(*) filter (days > 124 and days <= 390) as slow, count(*) filter (coalesce(days > 390, true)) as very_slow
from (select *, coalesce(days_exposition, max(days_exposition) over ()) as days from typed) group by all
"""
