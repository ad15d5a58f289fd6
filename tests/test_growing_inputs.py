"""Work on growing tables: each input is read as often as needed, and by many tasks."""

from __future__ import annotations

import datetime
import threading

from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tabloop.ml.models import random_search
from tabloop.plans import heart_models
from tabloop.sources.tables import SCHEMAS
from tabloop.streaming import scoring


def test_patient_in_two_files_counts_once_in_each(spark, tmp_path, monkeypatch):
    class Model:
        def transform(self, rows):
            return rows.withColumn("probability", array_to_vector(F.array(F.lit(0.25), F.lit(0.75))))

    monkeypatch.setattr(heart_models, "load_bundle", lambda *_: (Model(), {"threshold": 0.5}))
    names = [f.name for f in SCHEMAS["patients"].fields]
    patients = spark.createDataFrame([tuple(7 if name == "id" else None for name in names)], SCHEMAS["patients"])
    batch = patients.withColumn("source_file", F.explode(F.array(F.lit("a.csv"), F.lit("b.csv"))))
    scoring.score_batch(spark, batch, 0, "", str(tmp_path))
    found = spark.read.parquet(f"{tmp_path}/summary/batch_id=0").orderBy("source_file").collect()
    assert [(r.source_file, r.prediction, r.patients) for r in found] == [("a.csv", 1, 1), ("b.csv", 1, 1)]


def test_search_runs_certain_trials_side_by_side():
    space = {"x": ("float", 0.0, 1.0)}
    alone = random_search(space, lambda s: -s["x"], trials=9, patience=2, seed=3)
    both = threading.Barrier(2)
    waited = []

    def score(settings: dict) -> float:
        if len(waited) < 2:
            waited.append(1)
            both.wait(timeout=20)
        return -settings["x"]

    found = random_search(space, score, trials=9, patience=2, seed=3, at_once=2)
    assert [t["x"] for t in found.trials] == [t["x"] for t in alone.trials]
    assert (found.best_params, found.best_score) == (alone.best_params, alone.best_score)
