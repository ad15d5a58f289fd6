"""Feature screening against numpy, comment models on invented comments, and the demand forecast on a planted pattern."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from tabloop.plans.cars import COLUMNS, clean_listings, compare_price_models
from tabloop.plans.patient_screening import feature_screening
from tabloop.plans.regression_models import demand_forecast
from tabloop.sources.tables import read_table
from tests.helpers import sf_dir


def test_screening_equals_numpy(spark):
    patients = read_table(spark, sf_dir("sf0.001"), "patients")
    found = feature_screening(patients).toPandas().set_index("feature")
    rows = patients.toPandas()
    rows = rows[rows["heart_attack_risk"].notna()].drop(columns="id")
    risk = rows.pop("heart_attack_risk").astype(float)
    assert found["missing_risk"].to_dict() == pytest.approx(rows[risk == 1].isna().mean().to_dict())
    gender = rows["gender"].str.strip().str.lower().replace({"1.0": "male", "0.0": "female"}).fillna("-1")
    rows["gender"] = gender.map({name: i for i, name in enumerate(sorted(gender.unique()))})
    rows = rows.fillna(-1).astype(float)
    assert found["correlation"].to_dict() == pytest.approx(rows.corrwith(risk).to_dict())
    spread = (rows.quantile(0.75) - rows.quantile(0.25)).replace(0, 1)
    x = ((rows - rows.median()) / spread)
    for name in x:
        others = x.drop(columns=name).to_numpy()
        left = x[name] - others @ np.linalg.lstsq(others, x[name], rcond=None)[0]
        assert found.loc[name, "vif"] == pytest.approx((x[name] ** 2).sum() / (left ** 2).sum(), rel=1e-6)
    assert sorted(found["relevance_rank"]) == list(range(1, len(found) + 1))


@pytest.fixture(scope="module")
def comments(spark):
    # invented comments: one in four has a word that stands for an insult
    rng = np.random.default_rng(4)
    neutral = ["river", "table", "green", "walk", "paper", "cloud", "music", "stone", "bread", "light"]
    rows = [(i, " ".join([*rng.choice(neutral, 8), *(["blorg"] if i % 4 == 0 else ["kind"])]), int(i % 4 == 0)) for i in range(240)]
    docs = spark.createDataFrame([row[:2] for row in rows] + [(900, None), (901, "river table walk paper cloud music stone bread blorg"), (902, "river table walk paper cloud music stone bread kind")], "doc_id long, text string").cache()
    labels = spark.createDataFrame([(i, toxic) for i, _, toxic in rows] + [(900, None)], "doc_id long, toxic int").cache()
    return docs, labels


def test_repeated_cars_go_and_models_are_compared(spark, tmp_path):
    # invented cars: the price follows from power and year; one listing is implausible, one comes twice, one has gaps
    rows = [(20 * (50 + i % 200) + 100 * (i % 10), f"type {i % 3}", 2000 + i % 10, None if i == 3 else "manual", 60 + i % 200, "m", 1000 * i, "petrol", "no") for i in range(400)]
    listings = spark.createDataFrame([*rows, rows[5], (5000, "t", 1900, "manual", 100, "m", 1, "petrol", "no")],
                                     "price int, vehicle_type string, registration_year int, gearbox string, power int, model string, kilometer int, fuel_type string, repaired string")
    cleaned = clean_listings(listings, f"{tmp_path}/cars")
    assert cleaned.count() == 400 and cleaned.columns == COLUMNS and cleaned.where("gearbox = 'unknown'").count() == 1 and cleaned.where("fuel_type = 'petrol'").count() == 0
    board = {row.model: row for row in compare_price_models(cleaned).collect()}
    assert len(board) == 4 and {row.holdout_rows for row in board.values()} == {20} and board["linear_regression"].holdout_rmse < 50


def test_forecast_uses_ten_folds(spark):
    # invented orders: a daily pattern that the hour before doesn't tell
    start = datetime.datetime(2018, 3, 1)
    rows = [(zone, start + datetime.timedelta(hours=hour), int(50 * zone + 40 * (hour % 24 in (8, 18)))) for zone in (1, 2) for hour in range(3000)]
    found, metrics, _ = demand_forecast(spark.createDataFrame(rows, "zone_id int, ts timestamp, num_orders int"))
    assert metrics["folds"] == 10 and metrics["test_rmse"] < metrics["previous_hour_rmse"] / 2
    assert found.count() == 600 and isinstance(found.toPandas(), pd.DataFrame)
