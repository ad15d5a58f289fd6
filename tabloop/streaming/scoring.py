"""Heart-risk scoring over patient CSV files landing in a folder.

Each micro-batch validates its rows, writes rejects with their violations to a
quarantine folder, scores the valid unlabelled rows with the stored bundle and
writes the predictions and a per-file class summary. Outputs are written to a
``batch_id=N`` partition with overwrite, so a batch replayed after a restart
replaces its own output instead of adding duplicates; the checkpoint keeps
track of the files already taken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.plans.heart import validate
from tabloop.plans.heart_models import score_patients
from tabloop.sources.tables import SCHEMAS

CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_patient_csv_stream(spark: SparkSession, input_dir: str, files_per_batch: int = 1) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS["patients"]).option("maxFilesPerTrigger", files_per_batch)
    for k, v in CSV_OPTIONS.items():
        reader = reader.option(k, v)
    return reader.csv(input_dir).withColumn("source_file", F.input_file_name())


def score_batch(spark: SparkSession, batch: DataFrame, batch_id: int, bundle_path: str, output_dir: str) -> None:
    part = f"batch_id={batch_id}"
    checked = validate(batch).cache()
    checked.filter("not is_valid").select("id", "violations", "source_file") \
        .write.mode("overwrite").parquet(f"{output_dir}/quarantine/{part}")
    valid = checked.filter("is_valid").drop("violations", "is_valid")
    scored = score_patients(spark, valid, bundle_path, keep=["source_file"])
    scored.drop("source_file").write.mode("overwrite").parquet(f"{output_dir}/results/{part}")
    scored.groupBy("source_file", "prediction").agg(F.count(F.lit(1)).alias("patients")) \
        .write.mode("overwrite").parquet(f"{output_dir}/summary/{part}")
    checked.unpersist()


def run_scoring_stream(spark: SparkSession, input_dir: str, bundle_path: str, output_dir: str, checkpoint_dir: str,
                       files_per_batch: int = 1, stop_after_batches: int | None = None):
    """Score the files that have arrived (available-now trigger) and stop;
    ``stop_after_batches`` stops earlier, as an interruption would."""
    stream = read_patient_csv_stream(spark, input_dir, files_per_batch)
    done = {"n": 0}

    def handle(batch: DataFrame, batch_id: int) -> None:
        if stop_after_batches is not None and done["n"] >= stop_after_batches:
            raise RuntimeError("stream interrupted on request")
        score_batch(spark, batch, batch_id, bundle_path, output_dir)
        done["n"] += 1

    query = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir) \
        .trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except Exception as exc:
        if "stream interrupted on request" not in str(exc):
            raise
    return query


def read_results(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema("id bigint, prediction int, probability double, batch_id int") \
        .parquet(f"{output_dir}/results").select("id", "prediction", "probability")


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(f"{output_dir}/quarantine")
