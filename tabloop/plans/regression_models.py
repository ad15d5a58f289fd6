"""Regression models: final heat temperature and next-hour taxi demand.

The featurizer is fitted once per training set and its vectors cached, so
cross-validation refits only the regressors. Taxi folds are expanding windows
in time: every fold trains on hours before its test hours only.
"""

from __future__ import annotations

import logging
import statistics
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import GBTRegressor
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloop.ml.boosting import boosting_curve
from tabloop.ml.models import REGRESSORS, feature_stages, log_run, packed, save_bundle, timed
from tabloop.operators.sampling import stratified_split_folds
from tabloop.plans.steel import MODEL_FEATURES, heat_features
from tabloop.plans.taxi import MAX_LAG, hourly_series, lag_features, test_size
from tabloop.session import shared_path
from tabloop.sources.tables import read_table

log = logging.getLogger(__name__)


def _mae(label: str) -> RegressionEvaluator:
    return RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="mae")


# --------------------------------------------------------------------------- steel

def heat_split(features: DataFrame, folds: int = 5, seed: int = 42) -> DataFrame:
    """Seeded 25% holdout of heats and folds of the rest (no label strata: a regression)."""
    return stratified_split_folds(features, "heat_key", None, test_size=0.25, k=folds, seed=seed)


def heat_temperature_regressor(features: DataFrame, seed: int = 42, folds: int = 3
                               ) -> tuple[DataFrame, dict, PipelineModel]:
    """Linear and random-forest candidates tuned by cross-validated MAE on the
    training heats; the best setting is refit and scored on the holdout."""
    split = heat_split(features, folds=folds, seed=seed).cache()
    train = split.filter("split = 'train'")
    holdout = split.filter("split = 'holdout'")
    stages, _ = feature_stages(MODEL_FEATURES, [])
    featurizer = Pipeline(stages=stages).fit(train)
    assembled = packed(featurizer.transform(train).select("final_temp", "fold", "features"))
    linear = REGRESSORS["linear"]().setLabelCol("final_temp").setFeaturesCol("features")
    forest = REGRESSORS["forest"](seed=seed, numTrees=100).setLabelCol("final_temp").setFeaturesCol("features")
    candidates = [(linear, ParamGridBuilder().addGrid(linear.regParam, [0.0, 0.1, 1.0]).build()),
                  (forest, ParamGridBuilder().addGrid(forest.maxDepth, [6, 10]).build())]
    board = []
    for est, grid in candidates:
        cv = CrossValidator(estimator=est, estimatorParamMaps=grid, evaluator=_mae("final_temp"), numFolds=folds,
                            foldCol="fold", parallelism=4, seed=seed).fit(assembled)
        board.append((min(cv.avgMetrics), type(est).__name__, cv.bestModel))
    cv_mae, family, best = min(board, key=lambda r: r[0])
    model = PipelineModel(stages=[*featurizer.stages, best])
    pred = model.transform(holdout)
    train_mean = train.select(F.avg("final_temp")).first()[0]
    metrics = {"cv_mae": cv_mae, "family": family, "leaderboard": {b[1]: b[0] for b in board},
               "holdout_mae": _mae("final_temp").evaluate(pred),
               "baseline_mae": pred.select(F.avg(F.abs(F.col("final_temp") - F.lit(train_mean)))).first()[0],
               "params": {p.name: v for p, v in best.extractParamMap().items()
                          if p.name in ("regParam", "maxDepth", "stepSize")}}
    assembled.unpersist()
    return pred.select("heat_key", "final_temp", "prediction"), metrics, model


def heat_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    out, metrics, model = heat_temperature_regressor(heat_features(spark, data_dir))
    save_bundle(model, shared_path(spark, "models", "heat_temperature"), {"features": MODEL_FEATURES, "metrics": metrics})
    log_run(spark, shared_path(spark, "runs", "heat_temperature"), metrics["params"], metrics)
    log.info("heat temperature model: %s", metrics)
    return out


def leaderboard(features: DataFrame, label: str, names: list[str], folds: int = 5, seed: int = 42) -> DataFrame:
    """Per model: mean and population std of fold MAE, fit and predict seconds
    of the refit on all training rows, and its holdout MAE."""
    spark = features.sparkSession
    split = heat_split(features, folds=folds, seed=seed).cache()
    train = split.filter("split = 'train'")
    holdout = split.filter("split = 'holdout'")
    stages, _ = feature_stages(MODEL_FEATURES, [])
    featurizer = Pipeline(stages=stages).fit(train)
    tr, ho = (packed(featurizer.transform(part).select(label, "fold", "features")) for part in (train, holdout))

    def judge(task: tuple[str, int]) -> float:
        name, fold = task
        model = REGRESSORS[name](seed=seed).setLabelCol(label).setFeaturesCol("features").fit(tr.filter(F.col("fold") != fold))
        return _mae(label).evaluate(model.transform(tr.filter(F.col("fold") == fold)))

    tasks = [(name, fold) for name in names for fold in range(folds)]
    with ThreadPoolExecutor(2 * folds) as pool:
        scores = dict(zip(tasks, pool.map(inheritable_thread_target(spark)(judge), tasks)))
    rows = []
    for name in names:  # one at a time, so that times can be compared
        maes = [scores[name, fold] for fold in range(folds)]
        est = REGRESSORS[name](seed=seed).setLabelCol(label).setFeaturesCol("features")
        model, fit_s = timed(lambda: est.fit(tr))
        pred = model.transform(ho).select(label, "prediction").cache()
        _, pred_s = timed(pred.count)
        rows.append((name, float(statistics.fmean(maes)), float(statistics.pstdev(maes)), fit_s, pred_s,
                     _mae(label).evaluate(pred)))
        pred.unpersist()
    tr.unpersist()
    ho.unpersist()
    schema = "model string, cv_mae_mean double, cv_mae_std double, fit_seconds double, predict_seconds double, " \
             "holdout_mae double"
    return spark.createDataFrame(rows, schema)


def heat_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    board = leaderboard(heat_features(spark, data_dir), "final_temp", ["linear", "forest", "gbt"])
    path = shared_path(spark, "reports", "heat_model_leaderboard")
    board.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def boosting_rounds(features: DataFrame, folds: int = 3, max_rounds: int = 100, patience: int = 50, seed: int = 42) -> tuple[DataFrame, list[int]]:
    """(fold, round, validation_mae, best) for each round of each fold, and the best rounds.

    A quarter of the heats is held out and not used. All folds run at the same time; features are fitted on the
    training folds only.
    """
    rows = heat_split(features, folds=folds, seed=seed).where("split = 'train'").persist()

    def judge(fold: int) -> tuple[list[float], int]:
        train, valid = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        featurizer = Pipeline(stages=feature_stages(MODEL_FEATURES, [])[0]).fit(train)
        train, valid = (packed(featurizer.transform(part).select("final_temp", "features")) for part in (train, valid))
        found = boosting_curve(boosted_heat_trees(seed), train, valid, max_rounds, patience)
        train.unpersist()
        valid.unpersist()
        return found

    with ThreadPoolExecutor(folds) as pool:
        curves = list(pool.map(inheritable_thread_target(features.sparkSession)(judge), range(folds)))
    rows.unpersist()
    found = [(fold, at, error, at == best) for fold, (errors, best) in enumerate(curves, start=1) for at, error in enumerate(errors, start=1)]
    return features.sparkSession.createDataFrame(found, "fold int, round int, validation_mae double, best boolean"), [best for _, best in curves]


def boosted_heat_trees(seed: int) -> GBTRegressor:
    return REGRESSORS["gbt"](seed=seed, maxDepth=3, lossType="squared").setLabelCol("final_temp").setFeaturesCol("features")


def heat_boosting_rounds(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Validation error after every boosting round; a model with the folds' median best round is stored."""
    features = heat_features(spark, data_dir)
    curve, best = boosting_rounds(features, seed=seed)
    rounds = int(statistics.median(best))
    train = packed(heat_split(features, folds=3, seed=seed).where("split = 'train'"))
    model = Pipeline(stages=[*feature_stages(MODEL_FEATURES, [])[0], boosted_heat_trees(seed).setMaxIter(rounds)]).fit(train)
    train.unpersist()
    save_bundle(model, shared_path(spark, "models", "heat_boosting"), {"features": MODEL_FEATURES, "rounds": rounds, "best_rounds": best})
    return curve


# --------------------------------------------------------------------------- taxi

TAXI_FEATURES = ["hour", "day", "dayofweek", *[f"lag_{k}" for k in range(1, MAX_LAG + 1)], "rolling_mean", "zone_mean"]


def forecast_rows(taxi: DataFrame) -> DataFrame:
    """Hourly lag features with the test flag (each zone's last 10% of hours).

    A zone enters as its mean over all earlier hours: one column however many zones there are, and no hour sees itself.
    """
    feats = lag_features(hourly_series(taxi))
    earlier = Window.partitionBy("zone_id").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)  # the hours of one zone
    return feats.withColumns({"zone_mean": F.avg("num_orders").over(earlier), "is_test": F.col("t") >= F.col("n") - test_size(F.col("n")),
                              "m": F.col("n") - test_size(F.col("n"))})


def demand_forecast(taxi: DataFrame, folds: int = 10, seed: int = 42) -> tuple[DataFrame, dict, PipelineModel]:
    """Candidates compared by expanding-window RMSE over ``folds`` equal test blocks
    of each zone's training hours; the winner is refit on all training hours and
    predicts the test hours. Rows without a full week of history are not used for
    fitting, so a fold that ends before has nothing to learn from and doesn't
    count. Folds run side by side."""
    rows = forecast_rows(taxi).cache()
    usable = rows.filter(~F.col("is_test") & F.col("rolling_mean").isNotNull())
    featurizer = Pipeline(stages=feature_stages(TAXI_FEATURES, [])[0]).fit(usable)
    data = packed(featurizer.transform(usable).select(
        "t", "m", F.floor(F.col("m") / (folds + 1)).alias("s"), F.col("num_orders").cast("double").alias("y"), "features"))
    rmse = RegressionEvaluator(labelCol="y", predictionCol="prediction", metricName="rmse")

    def estimator(name: str) -> Estimator:
        return REGRESSORS[name](seed=seed, lossType="squared").setLabelCol("y").setFeaturesCol("features")

    def judge(task: tuple[str, int]) -> float | None:
        name, fold = task
        start, end = (F.col("m") - (folds + 1 - k) * F.col("s") for k in (fold, fold + 1))
        train = data.filter(F.col("t") < start)
        if train.isEmpty():
            return None
        model = estimator(name).fit(train)
        return rmse.evaluate(model.transform(data.filter((F.col("t") >= start) & (F.col("t") < end))))

    tasks = [(name, fold) for name in ("linear", "gbt") for fold in range(1, folds + 1)]
    with ThreadPoolExecutor(folds) as pool:
        scores = [(name, score) for (name, _), score in zip(tasks, pool.map(inheritable_thread_target(taxi.sparkSession)(judge), tasks)) if score is not None]
    board = {name: float(statistics.fmean(score for of, score in scores if of == name)) for name in ("linear", "gbt")}
    winner = min(board, key=board.get)
    model = PipelineModel(stages=[*featurizer.stages, estimator(winner).fit(data)])
    test = rows.filter("is_test")
    pred = model.transform(test).select("zone_id", "hour_start", "num_orders", "prediction")
    prev = test.select(F.sqrt(F.avg(F.pow(F.col("num_orders") - F.col("lag_1"), 2)))).first()[0]
    metrics = {"cv_rmse": board, "winner": winner, "folds": len(scores) // 2,
               "test_rmse": pred.select(F.sqrt(F.avg(F.pow(F.col("num_orders") - F.col("prediction"), 2)))).first()[0],
               "previous_hour_rmse": prev}
    data.unpersist()
    rows.unpersist()
    return pred, metrics, model


def taxi_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    pred, metrics, model = demand_forecast(read_table(spark, data_dir, "taxi_orders"))
    save_bundle(model, shared_path(spark, "models", "taxi_demand"), {"features": TAXI_FEATURES, "metrics": metrics})
    log_run(spark, shared_path(spark, "runs", "taxi_demand"), {"folds": metrics["folds"]}, metrics)
    log.info("taxi demand forecast: %s", metrics)
    return pred
