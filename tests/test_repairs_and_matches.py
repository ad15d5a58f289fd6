"""Repairs of listings, matches of registrations and cleaned borrowers on rows worked out by hand (all invented)."""

from __future__ import annotations

from pyspark.sql import functions as F

from tabloop.functions.features import split_type_and_name
from tabloop.plans import borrowers, films, flats, marketing


def test_type_and_name_of_places(spark):
    names = {"деревня Старая Русса": ("деревня", "Старая Русса"), "Санкт-Петербург": (None, "Санкт-Петербург"), "посёлок": ("посёлок", None),
             "посёлок станции  Мга-2": ("посёлок станции", "Мга-2"), "": (None, None), None: (None, None)}
    rows = spark.createDataFrame([(name,) for name in names], "name string")
    found = {row.name: (row.kind, row.place) for row in rows.select("name", *(c.alias(n) for c, n in zip(split_type_and_name("name"), ("kind", "place")))).collect()}
    assert found == names


def test_listings_are_repaired_from_ever_wider_groups(spark):
    schema = "listing_id long, last_price double, total_area double, rooms int, floor int, floors_total int, ceiling_height double, citycenters_nearest double, locality_name string"
    rows = [(1, 12190.0, 40.0, 0, 1, 9, 2.5, 5000.0, "Город"), (2, 5e6, 50.0, 2, 5, 5, 2.7, None, "Город"), (3, 6e6, 60.0, 3, 2, None, None, 7000.0, "Город"),
            (4, 1e6, 20.0, 1, 1, None, 25.0, None, "деревня Дальняя"), (5, 1e6, 20.0, 1, 1, None, 100.0, None, "деревня Дальняя"), (6, 1e6, 0.0, 1, 2, 2, 1.0, None, None)]
    found = {row.listing_id: row for row in flats.repair_listings(spark.createDataFrame(rows, schema)).collect()}
    assert (found[1].rooms, found[1].last_price, found[1].locality_type) == (1, 12_190_000.0, "город")
    assert (found[2].citycenters_nearest, found[3].ceiling_height, found[3].floors_total) == (6000.0, 2.6, 7.0)
    assert (found[4].citycenters_nearest, found[4].floors_total, found[4].ceiling_height, found[5].ceiling_height) == (7000.0, None, 2.5, 62.5)
    assert (found[6].locality_type, found[6].locality, found[6].ceiling_height) == ("неизвестно", "неизвестно", 1.0)
    groups = flats.price_drivers(spark.createDataFrame(rows, schema).withColumn("citycenters_nearest", F.lit(None).cast("double"))).collect()
    assert sum(row.listings for row in groups) == 5 and {row.km_band for row in groups} == {None}


def test_registrations_match_after_clean_up(spark):
    schema = "registration_number string, show_start_date timestamp, genres string, director string, ratings string, refundable_support double, nonrefundable_support double, financing_source string, budget double"
    rows = [(" 0012", None, " драма, комедия", None, "72%", 10.0, None, "Фонд", 0.0), ("12", None, "драма", "А, Б", "7.4", 10.0, 5.0, "Фонд", 20.0), ("нет", None, None, "А", "?", None, None, None, None)]
    frame = spark.createDataFrame(rows, schema)
    shows = spark.createDataFrame([("12 ", 30.0), ("00012", 12.0), ("нет", 5.0), ("99", None)], "registration_number string, box_office double")
    assert [(row.shown, row.box_office) for row in films.with_box_office(frame, shows).orderBy("registration_number").collect()] == [(True, 42.0), (True, 42.0), (False, None)]
    assert {row[0] for row in films.shows_without_film(frame, shows).collect()} == {"нет", "99"}
    paid = films.support_payback(frame, shows).collect()
    assert [(row.year, row.main_genre, row.films, row.support, row.box_office, row.payback) for row in paid] == [(None, "драма", 1, 15.0, 42.0, 2.8)]
    ranked = {(row.factor, row.level): row for row in films.investor_ranking(frame, shows).collect()}
    assert (ranked["genre", "драма"].median_rating, ranked["director", "А"].median_rating) == (7.3, 7.4)
    assert (ranked["director", "А"].rating_rank, ranked["director", "Неизвестно"].rating_rank, ranked["genre", "Неизвестно"].rating_rank) == (1, 2, None)


def test_borrowers_count_once(spark):
    schema = "children int, days_employed double, education string, income_type string, debt int, total_income double, purpose string"
    rows = [(0, None, "Высшее", "служащий", 1, None, "свадьба"), (0, None, "высшее", "служащий", 1, None, "свадьба"), (20, 1.0, "высшее", "служащий", 0, 50_000.9, "авто"),
            (1, 1.0, "высшее", "служащий", 0, 10_000.0, "Жильё"), (1, 1.0, "высшее", "без работы", 0, None, "Жильё")]
    found = sorted((row.children, row.total_income) for row in borrowers.clean_borrowers(spark.createDataFrame(rows, schema)).collect() if row.total_income)
    assert found == [(0, 30_000), (1, 10_000)]


def test_orders_belong_to_the_campaign_in_their_id(spark):
    messages = spark.createDataFrame([(7, 1, "1-7-a", " Send"), (7, 1, "1-7-a", "click"), (7, 2, "2-7-b", "send"), (8, 1, "1-8-a", "open")],
                                     "bulk_campaign_id long, client_id long, message_id string, event string")
    purchases = spark.createDataFrame([(1, "1-7-a", 2, 10.0), (1, "1-7-a", 1, 5.0), (1, "1-7-z", 1, 1.0), (3, "3-x-a", 1, 4.0), (3, "3-9", 1, 4.0), (4, "4-9-a", 0, 4.0)],
                                      "client_id long, message_id string, quantity int, price double")
    found = {row[0]: tuple(row)[1:] for row in marketing.campaign_returns(messages, purchases).collect()}
    assert found == {7: (2, 1, 2, 1, 26.0, 13.0), 8: (0, 0, 0, 0, 0.0, None), None: (0, 0, 2, 1, 8.0, None), 9: (0, 0, 1, 1, 0.0, None)}
