"""From raw documents to packed training sequences, in stages that are stored one after the other.

1. documents of poor quality go;
2. of each group of near duplicates one document stays;
3. passages that an earlier document has are cut out;
4. what is left is packed into sequences of fixed length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.llm import packing, passages, quality, simhash
from tabloop.llm.token_counts import read_model
from tabloop.session import shared_path

SEQUENCE_TOKENS = 2048


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality.keep_good(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return simhash.keep_one(docs, shingle_words=3, max_bits=3)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    found = passages.remove_passages(docs, length=50)
    return found.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else found


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row per piece of a document: its sequence and its place there."""
    return packing.pack(packing.tokenise(docs, read_model("byte_bpe_50k.json"), SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of `folder`; each result is written to the shared folder and read by the next."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    run_id = spark.range(1).select(F.expr("uuid()")).first()[0]
    for number, (_, stage) in enumerate(STAGES):
        path = shared_path(spark, "corpus", run_id, str(number))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
