"""Heart-attack risk model: training with per-fold threshold choice, a persisted
bundle that is replaced only on a real gain, and batch scoring with it."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.ml.models import (CLASSIFIERS, bundle_exists, feature_stages, load_bundle, log_run, packed,
                               positive_probability, save_bundle, should_promote)
from tabloop.ml.stages import RobustMinMaxScaler
from tabloop.operators.metrics import choose_threshold, confusion_report, threshold_sweep
from tabloop.operators.sampling import stratified_split_folds
from tabloop.plans.heart import DERIVED, DOUBLE_COLUMNS, LABEL, SCALED, derived_features, validate
from tabloop.session import shared_path
from tabloop.sources.tables import read_table

log = logging.getLogger(__name__)

EXCLUDED = {"ck_mb", "troponin"}
UNSCALED = [c for c in DOUBLE_COLUMNS if c not in EXCLUDED and c not in SCALED]
FEATURES = [*[f"_s_{c}" for c in SCALED], *UNSCALED, *DERIVED]


def preprocessing_stages() -> list:
    """Robust + min-max scaling of the measured columns, gender one-hot, assembly.
    Fitted inside the pipeline, so only training rows shape it."""
    scaler = RobustMinMaxScaler(inputCols=SCALED, outputCols=[f"_s_{c}" for c in SCALED])
    stages, _ = feature_stages([*[f"_s_{c}" for c in SCALED], *UNSCALED, *DERIVED], ["gender"])
    return [scaler, *stages]


def _classifier(kind: str = "logistic", seed: int = 42):
    return CLASSIFIERS[kind](seed=seed).setLabelCol(LABEL).setFeaturesCol("features")


def training_rows(patients: DataFrame) -> DataFrame:
    """Valid labelled patients with derived features; id, ck_mb and troponin are not features."""
    valid = validate(patients).filter("is_valid").drop("violations", "is_valid")
    return derived_features(valid.filter(F.col(LABEL).isNotNull())).withColumn(LABEL, F.col(LABEL).cast("double"))


def train_heart_risk(patients: DataFrame, bundle_path: str, run_log: str, settings: dict | None = None) -> DataFrame:
    """Stratified 25% holdout, five stratified folds on the rest each choosing a
    threshold (precision >= 0.9, fewest false positives, then F2, then the
    lowest; 0.5 if none), refit on all training rows, holdout scored at the
    mean threshold. The bundle is replaced only if holdout F2 gains > 0.001."""
    settings = {"model": "logistic", "seed": 42, "folds": 5, "min_precision": 0.9, **(settings or {})}
    spark = patients.sparkSession
    rows = training_rows(patients)
    split = stratified_split_folds(rows, "id", LABEL, test_size=0.25, k=settings["folds"], seed=settings["seed"])
    split = packed(split)
    train = split.filter("split = 'train'")
    holdout = split.filter("split = 'holdout'")
    scored_folds = None
    for k in range(settings["folds"]):
        model = Pipeline(stages=[*preprocessing_stages(), _classifier(settings["model"], settings["seed"])]) \
            .fit(train.filter(F.col("fold") != k))
        part = positive_probability(model.transform(train.filter(F.col("fold") == k))).select("fold", LABEL, "probability")
        scored_folds = part if scored_folds is None else scored_folds.unionByName(part)
    sweep = threshold_sweep(scored_folds, LABEL, "probability", by=["fold"])
    chosen = choose_threshold(sweep, ["fold"], min_precision=settings["min_precision"])
    threshold = float(chosen.select(F.avg("threshold")).first()[0])
    final = Pipeline(stages=[*preprocessing_stages(), _classifier(settings["model"], settings["seed"])]).fit(train)
    scored = positive_probability(final.transform(holdout)) \
        .withColumn("prediction", (F.col("probability") >= threshold).cast("int"))
    report = confusion_report(scored, LABEL, "prediction").first().asDict()
    metrics = {"threshold": threshold, "fold_thresholds": [r.threshold for r in chosen.orderBy("fold").collect()],
               **report}
    old = load_bundle(spark, bundle_path)[1]["metrics"].get("f2") if bundle_exists(spark, bundle_path) else None
    promoted = should_promote(report["f2"], old)
    if promoted:
        save_bundle(final, bundle_path, {"threshold": threshold, "features": FEATURES, "metrics": metrics,
                                         "settings": settings})
    log_run(spark, run_log, settings, {**metrics, "promoted": promoted, "previous_f2": old})
    log.info("heart risk model: holdout f2 %.4f, threshold %.2f, promoted %s", report["f2"], threshold, promoted)
    out = scored.select("id", F.col(LABEL).cast("int").alias(LABEL), "probability", "prediction")
    return out


def heart_bundle_path(spark: SparkSession) -> str:
    return shared_path(spark, "models", "heart_risk")


def heart_risk_training(spark: SparkSession, data_dir: str) -> DataFrame:
    patients = read_table(spark, data_dir, "patients")
    return train_heart_risk(patients, heart_bundle_path(spark), shared_path(spark, "runs", "heart_risk"))


def score_patients(spark: SparkSession, patients: DataFrame, bundle_path: str, keep: list[str] | None = None) -> DataFrame:
    """Valid unlabelled patients scored with the stored bundle: id, prediction, probability and the columns to ``keep``."""
    model, meta = load_bundle(spark, bundle_path)
    rows = derived_features(validate(patients).filter("is_valid").filter(F.col(LABEL).isNull())
                            .drop("violations", "is_valid"))
    scored = positive_probability(model.transform(rows))
    return scored.select("id", (F.col("probability") >= F.lit(meta["threshold"])).cast("int").alias("prediction"),
                         "probability", *(keep or []))


def write_predictions(df: DataFrame, out_dir: str) -> dict:
    """Predictions as CSV (with header) and JSON records, and the count per predicted class."""
    df.write.mode("overwrite").option("header", "true").csv(f"{out_dir}/csv")
    df.write.mode("overwrite").json(f"{out_dir}/json")
    return {int(r.prediction): int(r["count"]) for r in df.groupBy("prediction").count().collect()}


def heart_risk_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the stored bundle (trained first when none is stored)."""
    bundle = heart_bundle_path(spark)
    if not bundle_exists(spark, bundle):
        heart_risk_training(spark, data_dir)
    scored = score_patients(spark, read_table(spark, data_dir, "patients"), bundle)
    out_dir = shared_path(spark, "predictions", "heart_risk")
    counts = write_predictions(scored, out_dir)
    log.info("heart risk batch scoring: %s per predicted class", counts)
    return spark.read.schema("id bigint, prediction int, probability double").json(f"{out_dir}/json")
