"""Reading tables and cutting lineage for the jobs over documents, pages and vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabloop.session import ensure_checkpoint_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpoint(frame: DataFrame) -> DataFrame:
    """`frame` stored in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()
