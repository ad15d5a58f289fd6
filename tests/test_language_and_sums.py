from __future__ import annotations

import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabloop.operators.profile import kde
from tabloop.operators.relational import count_by_period
from tabloop.operators.stats import poisson1_weights
from tabloop.operators.timeseries import resample
from tabloop.operators.vector_sums import vector_sums


def test_vector_sums_equal_plain_sums(spark):
    rows = [(i % 3 if i % 7 else None, float(i)) for i in range(5000)]
    found = vector_sums(spark.createDataFrame(rows, "g int, v double"), ["g"], lambda part: np.outer(part["v"], [1, 2]))
    want = {(g, place): (place + 1) * sum(v for h, v in rows if h == g) for g in (0, 1, 2, None) for place in (0, 1)}
    assert {(row.g, row.position): row.total for row in found.collect()} == want


def test_density_of_groups_with_and_without_spread(spark):
    values = np.random.default_rng(1).normal(size=300)
    rows = [("a", float(v)) for v in values] + [("b", 1.0), ("b", 1.0), ("c", None)]
    found = kde(spark.createDataFrame(rows, "g string, v double"), "v", ["g"], points=20).orderBy("g", "point").collect()
    grid, h = np.linspace(values.min(), max(values.max(), 1.0), 20), values.std(ddof=1) * 300 ** -0.2
    want = np.exp(-((grid[:, None] - values) / h) ** 2 / 2).mean(axis=1) / (h * np.sqrt(2 * np.pi))
    assert [row.density for row in found if row.g == "a"] == pytest.approx(list(want))
    assert {row.density for row in found if row.g == "b"} == {None}


def test_poisson_weights_have_mean_and_variance_one():
    weights = poisson1_weights(np.arange(-2000, 2000) * 7919, 250)
    assert weights.mean() == pytest.approx(1, abs=0.01) and weights.var() == pytest.approx(1, abs=0.01)
    assert abs(np.corrcoef(weights[:, 0], weights[:, 1])[0, 1]) < 0.06


def test_hours_stay_apart_when_daylight_saving_ends(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        start = int(datetime.datetime(2022, 11, 6, 4, tzinfo=datetime.timezone.utc).timestamp())
        rows = spark.range(4).select(F.timestamp_seconds(F.lit(start + 600) + F.col("id") * 3600).alias("ts"), F.lit(1).alias("v"))
        hours = count_by_period(rows, "ts", "hour").select(F.unix_seconds("period"), "rows").collect()
        assert sorted(map(tuple, hours)) == [(start + 3600 * i, 1) for i in range(4)]
        assert [row.v for row in resample(rows, "ts", "v").collect()] == [1, 1, 1, 1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
