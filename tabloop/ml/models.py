"""Model fitting, search, persistence and run logging on Spark ML.

Every fit is a distributed Spark ML job; the driver only loops over candidate
settings and folds, whose number is a parameter, and keeps their scores.
"""

from __future__ import annotations

import json
import logging
import math
import random
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.ml.stages import ColumnFill

log = logging.getLogger(__name__)


def feature_stages(numeric: list[str], categorical: list[str], out: str = "features",
                   fill: float = -1.0) -> tuple[list, list[str]]:
    """Stages that fill numeric nulls, one-hot encode text columns (unseen and
    null levels get their own slot) and assemble one vector."""
    stages = []
    if numeric:
        stages.append(ColumnFill(inputCols=numeric, value=fill))
    idx = [f"_ix_{c}" for c in categorical]
    ohe = [f"_oh_{c}" for c in categorical]
    if categorical:
        stages.append(StringIndexer(inputCols=categorical, outputCols=idx, handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=ohe, handleInvalid="keep", dropLast=False))
    stages.append(VectorAssembler(inputCols=[*numeric, *ohe], outputCol=out, handleInvalid="keep"))
    return stages, [*numeric, *ohe]


def positive_probability(df: DataFrame, col: str = "probability", name: str = "probability") -> DataFrame:
    """Replace the probability vector by the probability of class 1."""
    return df.withColumn(name, vector_to_array(F.col(col)).getItem(1))


CLASSIFIERS: dict[str, Callable[..., object]] = {
    "logistic": lambda **p: LogisticRegression(maxIter=p.get("maxIter", 50), regParam=p.get("regParam", 0.01),
                                               elasticNetParam=p.get("elasticNetParam", 0.0),
                                               **({"weightCol": p["weightCol"]} if p.get("weightCol") else {})),
    "forest": lambda **p: RandomForestClassifier(numTrees=p.get("numTrees", 40), maxDepth=p.get("maxDepth", 8),
                                                 seed=p.get("seed", 42)),
    "gbt": lambda **p: GBTClassifier(maxIter=p.get("maxIter", 20), maxDepth=p.get("maxDepth", 4),
                                     stepSize=p.get("stepSize", 0.15), seed=p.get("seed", 42)),
}

REGRESSORS: dict[str, Callable[..., object]] = {
    "linear": lambda **p: LinearRegression(regParam=p.get("regParam", 0.0), elasticNetParam=0.0, solver="normal"),
    "forest": lambda **p: RandomForestRegressor(numTrees=p.get("numTrees", 40), maxDepth=p.get("maxDepth", 8),
                                                seed=p.get("seed", 42)),
    "gbt": lambda **p: GBTRegressor(maxIter=p.get("maxIter", 30), maxDepth=p.get("maxDepth", 4),
                                    stepSize=p.get("stepSize", 0.1), lossType=p.get("lossType", "absolute"),
                                    seed=p.get("seed", 42)),
}


FEW_ROWS, MANY_ROWS = 20_000, 200_000  # a task's rows: no fewer unless the table is smaller, and no more


def packed(rows: DataFrame) -> DataFrame:
    """``rows`` in memory, in as many partitions as there are cores; in fewer if rows are few, in more if they are many.

    A fit of trees runs a job per tree and level. Tables that come out of a shuffle can have hundreds of nearly empty
    partitions, and then the tasks of all these jobs take much longer than their rows.
    """
    spread = rows.persist()
    n, cores = spread.count(), rows.sparkSession.sparkContext.defaultParallelism
    rounds = max(1, math.ceil(n / MANY_ROWS / cores))  # tasks in whole rounds, so that no core idles in the last one
    found = spread.coalesce(max(1, min(math.ceil(n / FEW_ROWS), cores * rounds))).persist()
    found.count()
    spread.unpersist()
    return found


@dataclass
class SearchResult:
    best_params: dict
    best_score: float
    trials: list[dict] = field(default_factory=list)


def random_search(space: dict[str, tuple], score: Callable[[dict], float], trials: int = 12, patience: int = 4,
                  seed: int = 42, maximize: bool = True, at_once: int = 1) -> SearchResult:
    """Seeded random search over ``space``: ('int', lo, hi), ('log', lo, hi),
    ('float', lo, hi) or ('choice', [values]). Stops after ``patience`` trials
    without a gain. ``score`` fits and evaluates one setting (a Spark job).

    Up to ``at_once`` trials run side by side, but only those that no result of
    the others could stop, so the trials are the same for any ``at_once``."""
    rng = random.Random(seed)
    best, best_params, since, history = None, {}, 0, []

    def draw() -> dict:
        params = {}
        for name, spec in space.items():
            kind = spec[0]
            if kind == "int":
                params[name] = rng.randint(spec[1], spec[2])
            elif kind == "log":
                params[name] = float(10 ** rng.uniform(math.log10(spec[1]), math.log10(spec[2])))
            elif kind == "float":
                params[name] = rng.uniform(spec[1], spec[2])
            else:
                params[name] = rng.choice(spec[1])
        return params

    with ThreadPoolExecutor(at_once) as pool:
        while len(history) < trials and (since < patience or not history):
            certain = max(1, min(at_once, trials - len(history), patience - since))
            drawn = [draw() for _ in range(certain)]
            for params, (value, seconds) in zip(drawn, pool.map(lambda params: timed(lambda: score(params)), drawn)):
                history.append({"trial": len(history), **params, "score": value, "seconds": seconds})
                better = best is None or (value > best if maximize else value < best)
                if better:
                    best, best_params, since = value, params, 0
                else:
                    since += 1
    return SearchResult(best_params, best if best is not None else float("nan"), history)


def save_bundle(model: PipelineModel, path: str, metadata: dict) -> str:
    """Persist a fitted pipeline with its threshold, feature list and metrics."""
    model.write().overwrite().save(f"{path}/model")
    spark = SparkSession.getActiveSession()
    spark.createDataFrame([(json.dumps(metadata),)], "metadata string").coalesce(1) \
        .write.mode("overwrite").json(f"{path}/metadata")
    return path


def load_bundle(spark: SparkSession, path: str) -> tuple[PipelineModel, dict]:
    model = PipelineModel.load(f"{path}/model")
    meta = json.loads(spark.read.json(f"{path}/metadata").first()["metadata"])
    return model, meta


def bundle_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/metadata/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def log_run(spark: SparkSession, path: str, params: dict, metrics: dict) -> None:
    """Append one run (settings and scores as JSON) to an append-only table."""
    row = [(time.strftime("%Y-%m-%d %H:%M:%S"), json.dumps(params, default=str), json.dumps(metrics, default=str))]
    spark.createDataFrame(row, "logged_at string, params string, metrics string").write.mode("append").parquet(path)


def should_promote(new_score: float, old_score: float | None, min_gain: float = 0.001) -> bool:
    """Replace a stored model only if the 4-decimal score gains more than ``min_gain``."""
    if old_score is None:
        return True
    return round(new_score * 10_000) - round(old_score * 10_000) > round(min_gain * 10_000)


def timed(fn: Callable[[], object]) -> tuple[object, float]:
    t0 = time.time()
    out = fn()
    return out, time.time() - t0


def fit_pipeline(stages: list, df: DataFrame) -> PipelineModel:
    return Pipeline(stages=stages).fit(df)

