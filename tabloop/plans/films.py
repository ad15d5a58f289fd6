"""Film registrations and box office: payback of state support, coverage by year, and whom to back.

The two tables share a registration number that people typed: it may have spaces around it or lack leading zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.operators.clean import strip_ws
from tabloop.operators.quantiles import quantiles
from tabloop.operators.sequence import ordered_cumsum
from tabloop.session import shared_path
from tabloop.sources.store import input_fingerprint, materialize
from tabloop.sources.tables import read_table, table_path

UNKNOWN = "Неизвестно"


def registration(number: Column) -> Column:
    """The number without white space and leading zeros; null for anything but digits."""
    digits = strip_ws(number)
    return F.when(digits.rlike("^[0-9]+$"), F.regexp_replace(digits, "^0+", ""))


def first_of(column: str) -> Column:
    """The first entry of a comma list."""
    return F.coalesce(strip_ws(F.split_part(F.col(column), F.lit(","), F.lit(1))), F.lit(UNKNOWN))


def with_box_office(films: DataFrame, shows: DataFrame) -> DataFrame:
    """``films`` with ``shown`` and ``box_office``, the sum over all rows of its number; null if none of these has a value."""
    takings = shows.groupBy(registration(F.col("registration_number")).alias("number")).agg(F.sum("box_office").alias("box_office"), F.lit(True).alias("shown"))
    return films.withColumn("number", registration(F.col("registration_number"))).join(takings, "number", "left") \
        .withColumns({"shown": F.coalesce("shown", F.lit(False)), "year": F.year("show_start_date")}).drop("number")


def shows_without_film(films: DataFrame, shows: DataFrame) -> DataFrame:
    return shows.withColumn("number", registration(F.col("registration_number"))).join(
        films.select(registration(F.col("registration_number")).alias("number")), "number", "left_anti").drop("number")


_MATCH_SQL = r"""
with typed as (select *, regexp_replace(registration_number, '^\s+|\s+$', '', 'g') as digits from films),
takings as (
  select regexp_replace(digits, '^0+', '') as number, sum(box_office) as box_office, true as shown
  from (select *, regexp_replace(registration_number, '^\s+|\s+$', '', 'g') as digits from shows) where regexp_matches(digits, '^[0-9]+$') group by 1),
matched as (
  select typed.*, year(show_start_date)::int as year, takings.box_office, coalesce(shown, false) as shown
  from typed left join takings on regexp_matches(digits, '^[0-9]+$') and regexp_replace(digits, '^0+', '') = number)
"""


def support_payback(films: DataFrame, shows: DataFrame) -> DataFrame:
    """Support, box office and their ratio by year and main genre, for films with state support.

    Films whose support exceeds their whole budget are faulty and don't count.
    """
    support = F.coalesce("refundable_support", F.lit(0.0)) + F.coalesce("nonrefundable_support", F.lit(0.0))
    backed = films.withColumn("support", support).where("financing_source is not null and support > 0 and (budget is null or support <= budget)")
    found = with_box_office(backed, shows).groupBy("year", first_of("genres").alias("main_genre")).agg(
        F.count("*").alias("films"), F.count_if("shown").alias("films_shown"), F.sum("support").alias("support"),
        F.coalesce(F.sum("box_office"), F.lit(0.0)).alias("box_office"))
    return found.withColumn("payback", F.col("box_office") / F.col("support"))


def film_support_payback(spark: SparkSession, data_dir: str) -> DataFrame:
    return support_payback(read_table(spark, data_dir, "films"), read_table(spark, data_dir, "shows"))


FILM_SUPPORT_PAYBACK_SQL = _MATCH_SQL + r"""
select year, coalesce(regexp_replace(split_part(genres, ',', 1), '^\s+|\s+$', '', 'g'), 'Неизвестно') as main_genre, count(*) as films,
  count(*) filter (shown) as films_shown, sum(support) as support, coalesce(sum(box_office), 0) as box_office, coalesce(sum(box_office), 0) / sum(support) as payback
from (select *, coalesce(refundable_support, 0) + coalesce(nonrefundable_support, 0) as support from matched)
where financing_source is not null and support > 0 and (budget is null or support <= budget) group by 1, 2
"""


def release_coverage(films: DataFrame, shows: DataFrame) -> DataFrame:
    """Films per year, how many were never shown, and total, mean and median box office of those where it is known."""
    rows = with_box_office(films, shows)
    years = rows.groupBy("year").agg(
        F.count("*").alias("films"), F.count_if(~F.col("shown")).alias("not_shown"), F.sum("box_office").alias("total_box_office"), F.avg("box_office").alias("mean_box_office"))
    medians = quantiles(rows, "box_office", [0.5], ["year"]).select(F.col("year").alias("of_year"), F.col("q0").alias("median_box_office"))
    return years.join(medians, F.col("year").eqNullSafe(F.col("of_year"))).select(
        "year", "films", "not_shown", (F.col("not_shown") / F.col("films")).alias("not_shown_share"), "total_box_office", "mean_box_office", "median_box_office")


def film_release_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage by year; box-office rows that match no film are kept in a table of their own."""
    films, shows = read_table(spark, data_dir, "films"), read_table(spark, data_dir, "shows")
    fingerprint = input_fingerprint(spark, [table_path(data_dir, name) for name in ("films", "shows")])
    materialize(spark, lambda: shows_without_film(films, shows), shared_path(spark, "shows_without_film", fingerprint))
    return release_coverage(films, shows)


FILM_RELEASE_COVERAGE_SQL = _MATCH_SQL + """
select year, count(*) as films, count(*) filter (not shown) as not_shown, count(*) filter (not shown) / count(*) as not_shown_share,
  sum(box_office) as total_box_office, avg(box_office) as mean_box_office, median(box_office) as median_box_office
from matched group by year
"""


def rating(text: Column) -> Column:
    """A number with at most one point; 72% is 7.2. Anything else is unknown."""
    cleaned = strip_ws(text)
    number = F.regexp_extract(cleaned, r"^([0-9]+\.?[0-9]*|\.[0-9]+)%?$", 1).try_cast("double")
    return F.when(cleaned.endswith("%"), number / 10).otherwise(number)


def investor_ranking(films: DataFrame, shows: DataFrame) -> DataFrame:
    """Directors and genres with their median rating and box office, and their ranks by each, the highest first."""
    rows = with_box_office(films, shows).withColumn("rating", rating(F.col("ratings")))
    factors = F.explode(F.array(*(F.struct(F.lit(name).alias("factor"), first_of(column).alias("level")) for name, column in (("director", "director"), ("genre", "genres")))))
    measures = F.explode(F.array(*(F.struct(F.lit(name).alias("measure"), F.col(name).alias("value")) for name in ("rating", "box_office"))))
    values = rows.select(factors.alias("f"), "rating", "box_office").select("f.*", measures.alias("m")).select("factor", "level", "m.*")
    medians = quantiles(values, "value", [0.5], ["factor", "level", "measure"]).withColumn("median", F.round("q0", 3)).drop("q0")
    # levels with the same median share a rank, so the ranks are counted over distinct medians
    sizes = medians.where("median is not null").groupBy("factor", "measure", "median").agg(F.count("*").alias("levels"))
    ranks = ordered_cumsum(sizes, [F.col("median").desc()], ["levels"], by=["factor", "measure"])
    ranks = ranks.select("factor", "measure", "median", (F.col("levels_cum") - F.col("levels") + 1).cast("int").alias("rank"))
    ranked = medians.join(ranks, ["factor", "measure", "median"], "left")
    counts = values.where("measure = 'rating'").groupBy("factor", "level").agg(F.count("*").alias("films"))

    def of(measure: str, name: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(name)))

    found = ranked.groupBy("factor", "level").agg(of("rating", "median").alias("median_rating"), of("box_office", "median").alias("median_box_office"),
                                                  of("rating", "rank").alias("rating_rank"), of("box_office", "rank").alias("box_office_rank"))
    return counts.join(found, ["factor", "level"])


def film_investor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return investor_ranking(read_table(spark, data_dir, "films"), read_table(spark, data_dir, "shows"))


FILM_INVESTOR_RANKING_SQL = _MATCH_SQL + r""",
rated as (select *, regexp_replace(ratings, '^\s+|\s+$', '', 'g') as r from matched),
levels as (
  select factor, coalesce(regexp_replace(split_part(names, ',', 1), '^\s+|\s+$', '', 'g'), 'Неизвестно') as level, box_office,
    case when regexp_matches(r, '^([0-9]+\.?[0-9]*|\.[0-9]+)%?$') then case when r like '%\%' escape '\' then rtrim(r, '%')::double / 10 else r::double end end as rating
  from (select 'director' as factor, director as names, * from rated union all select 'genre', genres, * from rated)),
medians as (
  select factor, level, count(*) as films, round(median(rating), 3) as median_rating, round(median(box_office), 3) as median_box_office from levels group by 1, 2)
select *, case when median_rating is not null then rank() over (partition by factor order by median_rating desc nulls last) end::int as rating_rank,
  case when median_box_office is not null then rank() over (partition by factor order by median_box_office desc nulls last) end::int as box_office_rank
from medians
"""
