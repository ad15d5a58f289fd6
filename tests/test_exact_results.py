"""Results that approximations, caps or null keys would spoil, on small tables made up here."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tabloop.ml.models import should_promote
from tabloop.operators.clean import duplicate_members, trim_quantiles
from tabloop.operators.stats import anova_f
from tabloop.plans import taxi, wells


def test_duplicates_with_a_null_key_are_found(spark):
    rows = spark.createDataFrame([(None, 1), (None, 2), ("a", 3), ("b", 4), ("b", 5)], "k string, v int")
    assert {r.v for r in duplicate_members(rows, ["k"]).collect()} == {1, 2, 4, 5}


def test_trimming_drops_nulls(spark):
    rows = spark.createDataFrame([(float(i),) for i in range(10)] + [(None,)], "v double")
    assert trim_quantiles(rows, ["v"], 0.5).count() == 5


def test_promotion_needs_more_than_the_least_gain():
    assert not should_promote(0.501, 0.500)
    assert should_promote(0.5011, 0.500)


def test_constant_column_has_no_anova_score(spark):
    rows = spark.createDataFrame([(i % 2, 0.1, float(i)) for i in range(30)], "label int, same double, other double")
    got = {r.name: r.f_score for r in anova_f(rows, "label", [F.col("same"), F.col("other")], ["same", "other"]).collect()}
    assert got["same"] is None and got["other"] is not None


def test_no_hour_is_lost_when_clocks_change(spark):
    start = dt.datetime(2018, 3, 10)
    rows = [(1, start + dt.timedelta(hours=h), 1) for h in range(72)]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = taxi.hourly_series(spark.createDataFrame(rows, "zone_id int, ts timestamp_ntz, num_orders int")).orderBy("t").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.t, r.hour_start, r.num_orders, r.n) for r in got] == [(h, ts, 1, 72) for h, (_, ts, _) in enumerate(rows)]


def test_mean_profit_is_the_mean_over_all_samples(spark):
    rng = np.random.default_rng(4)
    product = rng.gamma(2, 40, 900)
    guess = product + rng.normal(0, 30, 900)
    rows = [(0, i, float(g), float(p)) for i, (g, p) in enumerate(zip(guess, product), 1)]
    got = wells.expected_profit(spark.createDataFrame(rows, "region int, idx long, prediction double, product double")).first().mean_profit
    sums = []
    for _ in range(4000):
        drawn = rng.integers(0, 900, wells.SAMPLE_SIZE)
        sums.append(product[drawn[np.argsort(-guess[drawn])[:wells.WELLS_CHOSEN]]].sum())
    want = np.mean(sums) * wells.REVENUE_PER_UNIT - wells.BUDGET
    assert abs(got - want) < 0.002 * np.mean(sums) * wells.REVENUE_PER_UNIT
