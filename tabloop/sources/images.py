"""Image files as a manifest: path, label and train/validation split.

Only file metadata is read (the binary-file source skips content that is not
selected); pixels are decoded downstream by a caller's decoder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def image_manifest(spark: SparkSession, folder: str, labels: DataFrame | None = None, file_col: str = "file_name",
                   label_col: str = "label", validation_split: float = 0.0, seed: int = 42,
                   pattern: str = "*.{jpg,jpeg,png,bmp,gif}") -> DataFrame:
    """One row per image file: path, file name, label (from ``labels`` by file
    name, else the parent folder's name) and split ('train' or 'validation',
    by a seeded hash of the file name)."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true") \
        .load(folder).select("path", "length", "modificationTime")
    files = files.withColumn(file_col, F.regexp_extract("path", r"([^/]+)$", 1)) \
        .withColumn("_parent", F.regexp_extract("path", r"([^/]+)/[^/]+$", 1))
    if labels is not None:
        out = files.join(labels.select(file_col, label_col), file_col, "left")
    else:
        out = files.withColumn(label_col, F.col("_parent"))
    u = (F.xxhash64(F.lit(seed), F.col(file_col)).bitwiseAND(F.lit((1 << 53) - 1)) / float(1 << 53))
    return out.withColumn("split", F.when(u < validation_split, "validation").otherwise("train")).drop("_parent")
