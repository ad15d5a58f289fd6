"""Which patient features relate to heart-attack risk, which repeat others, and where values are missing more often."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabloop.operators.impute import fill_constant
from tabloop.operators.profile import missing_report, safe_corr
from tabloop.operators.quantiles import quantiles
from tabloop.operators.stats import cross_products, inflation_without_intercept
from tabloop.plans.heart import normalize_gender
from tabloop.sources.tables import read_table

LABEL = "heart_attack_risk"


def feature_screening(patients: DataFrame) -> DataFrame:
    """Per feature: missing shares by risk class, correlation with the risk and its rank, and variance inflation.

    Gaps count as -1 and genders as their place in the sorted list of genders. For the inflation each feature is centred on
    its median and divided by its interquartile range (1 where that is 0), and fitted without intercept by all others.
    """
    rows = patients.where(F.col(LABEL).isNotNull()).drop("id")
    names = [name for name in rows.columns if name != LABEL]
    missing = {(row.column_name, row[LABEL]): row.missing_share for row in missing_report(rows, by=[LABEL]).collect()}  # two rows per column
    texts = [name for name in names if isinstance(rows.schema[name].dataType, StringType)]
    rows = fill_constant(rows.withColumn("gender", normalize_gender(F.col("gender"))), cols=[name for name in names if name not in texts])
    for name in texts:
        levels = sorted(row[0] for row in rows.select(name).distinct().where(F.col(name).isNotNull()).collect())  # a short list of categories
        rows = rows.withColumn(name, F.array_position(F.array(*map(F.lit, levels)), F.col(name)) - 1 if levels else F.lit(-1))
    rows = rows.select(LABEL, *(F.col(name).cast("double").alias(name) for name in names)).persist()
    correlation = rows.agg(*(safe_corr(name, LABEL).alias(name) for name in names)).first()
    quarters = {row.name: row for row in quantiles(rows.unpivot([], names, "name", "value"), "value", [0.25, 0.5, 0.75], ["name"]).collect()}
    scaled = rows.select(*(((F.col(name) - quarters[name].q1) / ((quarters[name].q2 - quarters[name].q0) or 1.0)).alias(name) for name in names if name in quarters))
    inflation = dict(zip(scaled.columns, inflation_without_intercept(cross_products(scaled, scaled.columns))))
    rows.unpersist()
    order = sorted(names, key=lambda name: (correlation[name] is None, -abs(correlation[name] or 0.0), name))
    return patients.sparkSession.createDataFrame(
        [(name, missing.get((name, 0)), missing.get((name, 1)), correlation[name], inflation.get(name), order.index(name) + 1) for name in names],
        "feature string, missing_no_risk double, missing_risk double, correlation double, vif double, relevance_rank int")


def patient_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_screening(read_table(spark, data_dir, "patients"))
