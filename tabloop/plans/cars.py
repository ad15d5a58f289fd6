"""Used cars: cleaning of listings and a comparison of price models."""

from __future__ import annotations

import logging
import math
import statistics
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.ml.models import feature_stages, log_run, packed, timed
from tabloop.operators.impute import fill_constant
from tabloop.operators.sequence import row_numbers, seeded_hash
from tabloop.session import shared_path
from tabloop.sources.store import is_stored, materialize

log = logging.getLogger(__name__)

COLUMNS = ["price", "vehicle_type", "registration_year", "gearbox", "power", "model", "kilometer", "fuel_type", "repaired"]
PLAUSIBLE = {"registration_year": (1960, 2016), "price": (300, 14_600), "power": (54, 300)}
SAME_FUEL = {"petrol": "gasoline"}
NUMBERS = ["registration_year", "power", "kilometer"]
CATEGORIES = ["vehicle_type", "gearbox", "model", "fuel_type", "repaired"]


def plausible_listings(listings: DataFrame) -> DataFrame:
    """Listings with plausible figures, gaps in categories filled and one name per fuel; repeats stay."""
    rows = listings.select(*COLUMNS)
    for name, bounds in PLAUSIBLE.items():
        rows = rows.where(F.col(name).between(*bounds))
    rows = fill_constant(rows, cols=CATEGORIES).where("kilometer is not null")
    return rows.replace(SAME_FUEL, subset=["fuel_type"])


def clean_listings(listings: DataFrame, path: str) -> DataFrame:
    """The distinct plausible listings, stored at ``path`` once; how many rows were repeats goes to the run log."""
    spark, new = listings.sparkSession, not is_stored(listings.sparkSession, path)
    rows = plausible_listings(listings)
    found = materialize(spark, rows.distinct, path)
    if new:
        kept = found.count()
        counts = {"kept": kept, "repeats": rows.count() - kept}
        log_run(spark, shared_path(spark, "runs", "car_listing_cleaning"), {"path": path}, counts)
        log.info("car listings: %s", counts)
    return found


def candidates(seed: int) -> dict[str, list[Estimator]]:
    """Each model with the settings to choose from."""
    return {
        "linear_regression": [LinearRegression(regParam=penalty) for penalty in (0.0, 1.0)],
        "decision_tree": [DecisionTreeRegressor(maxDepth=depth, seed=seed) for depth in (6, 10)],
        "random_forest": [RandomForestRegressor(maxDepth=depth, numTrees=30, seed=seed) for depth in (6, 10)],
        "boosted_trees": [GBTRegressor(maxDepth=depth, maxIter=20, stepSize=0.2, seed=seed) for depth in (3, 5)],
    }


def split_listings(listings: DataFrame, folds: int, seed: int) -> DataFrame:
    """Distinct listings with ``part``: 5% holdout, a quarter of the others for validation, and numbered folds."""
    rows = row_numbers(listings.withColumn("_draw", seeded_hash(seed, *COLUMNS)), [F.col("_draw"), *map(F.col, COLUMNS)], name="_place").drop("_draw")
    n = listings.count()
    holdout = round(0.05 * n)
    valid = holdout + round(0.25 * (n - holdout))
    part = F.when(F.col("_place") <= holdout, "holdout").when(F.col("_place") <= valid, "validation").otherwise("train")
    return rows.withColumns({"part": part, "fold": (F.col("_place") % folds).cast("int")}).drop("_place")


def compare_price_models(listings: DataFrame, folds: int = 3, seed: int = 42) -> DataFrame:
    """Errors and times of each kind of model, with the settings that cross-validation prefers.

    Encoding is fitted on the rows that the model trains on; categories that it hasn't seen share a place of their own.
    """
    rows = packed(split_listings(listings, folds, seed))
    train, valid, holdout = (rows.where(F.col("part") == part) for part in ("train", "validation", "holdout"))
    rmse = RegressionEvaluator(labelCol="price", metricName="rmse")

    def fit(model: Estimator, frame: DataFrame) -> PipelineModel:
        return Pipeline(stages=[*feature_stages(NUMBERS, CATEGORIES)[0], model.copy().setLabelCol("price")]).fit(frame)

    def search(models: list[Estimator]) -> tuple[list[float], PipelineModel]:
        def judge(task: tuple[Estimator, int]) -> float:
            model, fold = task
            return rmse.evaluate(fit(model, train.where(F.col("fold") != fold)).transform(train.where(F.col("fold") == fold)))

        with ThreadPoolExecutor(len(models) * folds) as pool:
            errors = list(pool.map(inheritable_thread_target(listings.sparkSession)(judge), [(model, fold) for model in models for fold in range(folds)]))
        scores = [errors[at:at + folds] for at in range(0, len(errors), folds)]
        errors, best = min(zip(scores, models), key=lambda found: statistics.fmean(found[0]))
        return errors, fit(best, train)

    found, n_holdout = [], holdout.count()
    for name, models in candidates(seed).items():
        (errors, fitted), fit_seconds = timed(lambda: search(models))
        _, predict_seconds = timed(lambda: fitted.transform(valid).agg(F.sum("prediction")).first())
        scores = [rmse.evaluate(fitted.transform(part)) if part.take(1) else math.nan for part in (valid, holdout)]
        found.append((name, statistics.fmean(errors), statistics.pstdev(errors), fit_seconds, predict_seconds, *scores, n_holdout))
    rows.unpersist()
    return listings.sparkSession.createDataFrame(
        found, "model string, cv_rmse double, cv_rmse_std double, fit_seconds double, predict_seconds double, validation_rmse double, holdout_rmse double, holdout_rows bigint")
