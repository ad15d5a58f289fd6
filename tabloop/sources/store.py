"""Readers and writers: delimited files, databases, stored tables that are reused."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(spark: SparkSession, path: str, sep: str = ",", schema: T.StructType | None = None,
                   decimal_comma: list[str] | None = None, date_columns: list[str] | None = None,
                   drop_index: bool = True) -> DataFrame:
    """CSV or TSV with a header.

    A declared schema is used as given; without one the types are inferred
    (one extra pass over the files). ``decimal_comma`` columns hold numbers like
    ``3,14`` and become doubles; ``date_columns`` become timestamps, bad values
    null. An unnamed leading index column (``_c0``) is dropped.
    """
    reader = spark.read.option("header", "true").option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    if drop_index and "_c0" in df.columns:
        df = df.drop("_c0")
    for c in decimal_comma or []:
        df = df.withColumn(c, F.regexp_replace(F.col(c).cast("string"), ",", ".").try_cast("double"))
    for c in date_columns or []:
        df = df.withColumn(c, F.try_to_timestamp(F.col(c).cast("string")))
    return df


def read_first_available(readers: list[Callable[[], DataFrame]]) -> DataFrame:
    """Return the first reader's frame that resolves, e.g. a local copy then a shared one."""
    errors = []
    for read in readers:
        try:
            df = read()
            df.schema  # resolves the source: a missing path fails here
            return df
        except Exception as exc:
            errors.append(str(exc).splitlines()[0])
    raise FileNotFoundError("no source could be read: " + "; ".join(errors))


def read_database(spark: SparkSession, url: str, table: str, properties: dict | None = None,
                  partition_column: str | None = None, lower: int | None = None,
                  upper: int | None = None, partitions: int = 8) -> DataFrame:
    """A whole table, or a ``(select ...) q`` query, over JDBC.

    With a numeric ``partition_column`` and bounds the read is split into
    ``partitions`` parallel range queries instead of one connection.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower).option("upperBound", upper)
                  .option("numPartitions", partitions))
    return reader.load()


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write a result as parquet, CSV (with header) or JSON records."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    elif fmt == "json":
        writer.json(path)
    else:
        writer.format(fmt).save(path)
    return path


@lru_cache(maxsize=1)
def code_version() -> str:
    """A digest of the library's own source files, so that tables built by other code are not reused."""
    package = Path(__file__).resolve().parents[1]
    digest = hashlib.sha256()
    for path in sorted(package.rglob("*.py")):
        digest.update(str(path.relative_to(package)).encode() + b"\0" + path.read_bytes())
    return digest.hexdigest()


def input_fingerprint(spark: SparkSession, paths: list[str], extra: dict | None = None) -> str:
    """A digest of the input files' names, sizes and modification times, and of the library's code.

    Only file metadata is listed: the binary-file source skips the content
    column when it is not selected.
    """
    listing = (spark.read.format("binaryFile").load(paths)
               .select("path", "length", "modificationTime")
               .orderBy("path").collect())
    payload = json.dumps({"files": [(r.path, r.length, str(r.modificationTime)) for r in listing],
                          "extra": extra or {}, "code": code_version()}, sort_keys=True)
    return hashlib.sha256(payload.encode()).hexdigest()[:16]


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether a complete table lies at ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS"))


def materialize(spark: SparkSession, build: Callable[[], DataFrame], path: str) -> DataFrame:
    """Reuse the table stored at ``path`` if it is complete, else build, store and read it.

    Reading the stored table back cuts the lineage, so later stages start from
    files instead of recomputing the plan.
    """
    if not is_stored(spark, path):
        build().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def catalog_summary(spark: SparkSession, prefix: str = "", preview: int = 5) -> list[tuple[str, T.StructType, DataFrame]]:
    """Sorted names, schemas and a ``preview``-row sample of the catalogue's tables and views."""
    names = sorted(t.name for t in spark.catalog.listTables() if t.name.startswith(prefix))
    return [(name, spark.table(name).schema, spark.table(name).limit(preview)) for name in names]
