"""Model evaluation helpers: residuals, feature importances by name and
comparison of two prediction sets."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.operators.metrics import confusion_report
from tabloop.operators.profile import describe, histogram


def residual_report(df: DataFrame, label: str, prediction: str, bins: int = 20) -> dict[str, DataFrame]:
    """Residuals and absolute errors per row, their description and histogram."""
    rows = df.withColumn("residual", F.col(label) - F.col(prediction)) \
        .withColumn("abs_error", F.abs(F.col("residual")))
    return {"rows": rows, "describe": describe(rows, ["residual", "abs_error"]),
            "histogram": histogram(rows, "residual", bins)}


def vector_names(rows: DataFrame, vector: str = "features") -> list[str]:
    """The name of each entry of an assembled vector, from the column's metadata; encoded text columns have several."""
    found = rows.schema[vector].metadata.get("ml_attr", {})
    names = {entry["idx"]: entry.get("name", str(entry["idx"])) for kind in found.get("attrs", {}).values() for entry in kind}
    return [names.get(at, str(at)) for at in range(found.get("num_attrs", len(names)))]


def feature_importance(model: PipelineModel, rows: DataFrame, top: int | None = None) -> DataFrame:
    """Tree importances, or signed coefficients (with their magnitude) of a
    linear model, by feature name, strongest first. ``rows`` are any that the model accepts."""
    last = model.stages[-1]
    if hasattr(last, "featureImportances"):
        values = [float(v) for v in last.featureImportances.toArray()]
    elif hasattr(last, "coefficients"):
        values = [float(v) for v in last.coefficients.toArray()]
    else:
        raise ValueError("the last stage has neither importances nor coefficients")
    names = vector_names(model.transform(rows.limit(0)), last.getFeaturesCol())
    found = sorted(zip(names, values, strict=True), key=lambda r: (-abs(r[1]), r[0]))[:top]
    return rows.sparkSession.createDataFrame(found, "feature string, importance double") \
        .withColumn("magnitude", F.abs("importance"))


def compare_predictions(predicted: DataFrame, answers: DataFrame, key: str, prediction: str = "prediction",
                        label: str | None = None) -> DataFrame:
    """Checks a submission against the answers: the prediction column exists,
    row counts match, keys match one to one, then the confusion report."""
    if prediction not in predicted.columns:
        raise ValueError(f"no {prediction} column")
    label = label or prediction
    n_pred, n_ans = predicted.count(), answers.count()
    if n_pred != n_ans:
        raise ValueError(f"{n_pred} predictions for {n_ans} answers")
    joined = predicted.select(key, F.col(prediction).alias("_p")).join(
        answers.select(key, F.col(label).alias("_y")), key)
    if joined.count() != n_ans:
        raise ValueError("prediction keys do not match the answers")
    return confusion_report(joined, "_y", "_p")
