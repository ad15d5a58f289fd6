"""Early stops, pruned searches and the feed-forward network, on data with a planted signal."""

from __future__ import annotations

import random
import statistics

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import functions as F

from tabloop.ml.boosting import boosting_curve, stop_at
from tabloop.ml.models import feature_stages, packed
from tabloop.ml.network import Network, fit_network
from tabloop.operators.evaluation import feature_importance
from tabloop.plans.stars import star_temperatures


@pytest.mark.parametrize("errors, expected", [([5, 4, 3, 3, 4, 5, 1], (3, 5)), ([5, 4], (2, 2)), ([1, 1, 1, 1], (1, 3)), ([2, 3, 1, 0], (4, 4))])
def test_judging_stops_after_the_patience(errors, expected):
    assert stop_at(errors, 2) == expected


def test_boosting_ends_soon_where_nothing_is_left_to_learn(spark):
    rng = np.random.default_rng(1)
    rows = [(float(x > 0.5) + float(rng.normal(0, 0.3)), [float(x)]) for x in rng.random(400)]
    frame = spark.createDataFrame(rows, "label double, x array<double>").select("label", array_to_vector("x").alias("features"))
    train, valid = frame.where("abs(hash(label)) % 2 = 0").cache(), frame.where("abs(hash(label)) % 2 = 1").cache()
    errors, best = boosting_curve(GBTRegressor(maxDepth=2, stepSize=0.5, seed=1), train, valid, max_rounds=40, patience=5)
    assert errors.index(min(errors)) + 1 == best and len(errors) == best + 5 and min(errors) < 0.35


def test_importances_keep_their_names_behind_encoded_text(spark):
    rows = [(f"level {i % 4}", float(i % 7), float(i % 5), float(3 * (i % 5) + 10 * (i % 4 == 2))) for i in range(400)]
    frame = spark.createDataFrame(rows, "kind string, noise double, useful double, label double")
    stages, _ = feature_stages(["noise", "useful"], ["kind"])
    model = Pipeline(stages=[*stages, LinearRegression(regParam=0.001)]).fit(frame)
    found = {row.feature: row.importance for row in feature_importance(model, frame).collect()}
    assert found["useful"] == pytest.approx(3, abs=0.05) and abs(found["noise"]) < 0.05
    kinds = {name: value for name, value in found.items() if "level" in name}
    assert max(kinds, key=kinds.get).endswith("level 2")


def test_gradients_of_the_network_equal_differences():
    rng = np.random.default_rng(2)
    network = Network.start((3, 5, 4, 1), 1)
    x, y = rng.normal(size=(20, 3)), rng.normal(size=20)
    found, loss = network.gradient(x, y), lambda w: ((Network(network.sizes, w).forward(x)[-1][:, 0] - y) ** 2).mean() / 2
    for at in range(0, len(found), 7):
        step = np.eye(len(found))[at] * 1e-6
        assert found[at] == pytest.approx((loss(network.weights + step) - loss(network.weights - step)) / 2e-6, abs=1e-6)


def test_network_learns_a_bend_and_keeps_its_best_epoch(spark):
    rng = np.random.default_rng(3)
    frame = spark.createDataFrame([([float(x)], float(abs(x))) for x in rng.normal(size=1500)], "features array<double>, label double")
    network, history = fit_network(frame.where("label > 0.1"), frame.where("label <= 0.1"), hidden=(16,), epochs=15, patience=15)
    error = frame.where("label <= 0.1").select(F.sqrt(F.avg(F.pow(network.predict(F.col("features")) - F.col("label"), 2)))).first()[0]
    assert error == pytest.approx(min(history)) and error < 0.2


def test_star_temperatures_with_odd_rows(spark):
    # invented stars: the colour alone tells the temperature; some have gaps or colours that training never saw
    rows = [(i, ["Red ", "blue"][i % 2], 3000 if i % 2 == 0 else 9000, 1.0, 1.0, i % 5 == 0) for i in range(400)]
    rows += [(1000, "Green", 5000, None, -1.0, True), (1001, None, None, 1.0, 1.0, True), (1002, None, None, 1.0, 1.0, False)]
    found, scores = star_temperatures(spark.createDataFrame(rows, "star_id long, raw_color string, temperature int, radius double, luminosity double, is_test boolean"))
    found = {row.star_id: row for row in found.collect()}
    assert len(found) == 82 and scores["test_rmse"] < 1500 and found[1000].star_color == "green" and found[1001].absolute_error is None
    assert {row.star_color for row in found.values()} == {"red", "blue", "green", None}


def test_packed_keeps_all_rows_in_few_partitions(spark):
    found = packed(spark.range(1000).repartition(64))
    assert found.rdd.getNumPartitions() == 1
    assert sorted(row.id for row in found.collect()) == list(range(1000))
    found.unpersist()
