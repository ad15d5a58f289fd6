"""Whitening of embeddings: their leading principal components, scaled to unit variance and free of correlation.

Collections of vectors hold many copies. Each distinct vector is kept once with the number of its copies, which weighs it
in the mean and the covariance, and it is whitened once; the rows then get the result of their vector.

Every task adds up its own share of the sums and of the centred cross products. Only results of the size of one vector
(the mean) and of one square matrix (the covariance) reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.llm.tables import checkpoint, read

SCALE = 1024
OFFSET = 100_000
LARGEST = 1 << 62  # levels further out count as this far out
FREQUENT_SHARE = 1000  # fewer than so many vectors can have more than this fraction of all rows each
EXACT = 1 << 62


def levels(embedding: Column) -> Column:
    """floor(SCALE * c) + OFFSET of each component; null for a vector that is null or has a null or non-finite component."""
    values = F.transform(embedding, lambda v: v.cast("double"))
    usable = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    near = F.transform(values, lambda v: F.greatest(F.least(v * SCALE, F.lit(float(LARGEST))), F.lit(float(-LARGEST))))
    return F.when(usable, F.transform(near, lambda v: F.floor(v) + OFFSET))


def deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """n * x - sums, exactly: as 64-bit integers where these suffice, else as Python's."""
    if len(x) and max(int(x.max()), -int(x.min())) * n + max(map(abs, sums)) < EXACT:
        return x * n - np.array(sums, np.int64)
    return x.astype(object) * n - np.array(sums, object)


def squared_length(difference: np.ndarray) -> pa.Array:
    """Sum of squares of each row as an exact decimal; null beyond 38 digits."""
    if difference.dtype != object and (not difference.size or int(np.abs(difference).max()) ** 2 * difference.shape[1] < EXACT):
        return pa.array((difference * difference).sum(axis=1)).cast(pa.decimal128(38, 0))
    total = (difference.astype(object) ** 2).sum(axis=1)
    return pa.array([Decimal(int(v)) if v < 10 ** 38 else None for v in total], pa.decimal128(38, 0))


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cross_products(frame: DataFrame, weight: str, width: int, centred: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all rows of weight * v v', v being the rows' vectors of `width` numbers that `centred` gives."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            vectors = centred(batch)
            total += (vectors * batch[weight].to_numpy()[:, None]).T @ vectors
        cell = np.arange(width * width)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(total.ravel())], ["cell", "value"])

    found = np.zeros(width * width)
    for cell, value in frame.mapInArrow(add, "cell long, value double").groupBy("cell").agg(F.sum("value")).collect():  # width ** 2 rows
        found[cell] = value
    return found.reshape(width, width)


def whiten(vectors: DataFrame, components: int = 8, copies_count: bool = True) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for `vectors` (vec_id, embedding).

    Components are numbered from 1 by falling variance. `n` is the number of vectors in the fit: all usable rows, or each
    distinct vector once without `copies_count`. `deviation` is the exact sum of squares of n * x minus the sum of all x;
    null beyond 38 digits. `explained` is the component's share of the whole variance, and `identity_error` how far the
    covariance of the results is from the identity.

    Vectors that are null, empty, hold a null or non-finite entry, or have another length than most take no part. Repeated
    rows and ids give rows of their own. A component without variance has null as its whitened value. An empty table gives
    an empty result.
    """
    rows = vectors.select("vec_id", levels(F.col("embedding")).alias("x")).where("x is not null and size(x) > 0")
    distinct = checkpoint(rows.groupBy("x").agg(F.count("*").alias("copies")))
    common = distinct.groupBy(F.size("x").alias("width")).agg(F.sum("copies").alias("rows")).orderBy(F.desc("rows"), "width").first()
    width = common.width if common else 1
    distinct = distinct.where(F.size("x") == width).withColumn("weight", F.col("copies") if copies_count else F.lit(1).cast("long"))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        high, low, n = np.zeros(width, np.int64), np.zeros(width, np.int64), 0
        for batch in batches:
            x, weight = matrix(batch["x"], width), batch["weight"].to_numpy()
            high, low, n = high + weight @ (x >> 32), low + weight @ (x & 0xFFFFFFFF), n + int(weight.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width)), pa.array(high), pa.array(low), pa.array(np.full(width, n))], ["at", "high", "low", "n"])

    exact = [F.sum(F.col(name).cast("decimal(20,0)")).alias(name) for name in ("high", "low", "n")]
    parts = {row["at"]: row for row in distinct.mapInArrow(add, "at long, high long, low long, n long").groupBy("at").agg(*exact).collect()}
    n = int(parts[0]["n"]) if parts else 0
    sums = [(int(parts[at]["high"]) << 32) + int(parts[at]["low"]) if parts else 0 for at in range(width)]

    def centred(batch: pa.RecordBatch) -> np.ndarray:
        return deviations(matrix(batch["x"], width), n, sums).astype(np.float64) / max(n, 1)

    covariance = cross_products(distinct, "weight", width, centred) / max(n, 1)
    variance, directions = np.linalg.eigh(covariance)
    variance, directions = variance[::-1][:components], directions[:, ::-1][:, :components]
    total = float(np.trace(covariance))
    varies = variance > max(float(variance[0]), 0.0) * width * np.finfo(float).eps
    projection = directions[:, varies] / np.sqrt(variance[varies])

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array((centred(batch) @ projection).ravel())
            offsets = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * projection.shape[1])
            squares = squared_length(deviations(matrix(batch["x"], width), n, sums))
            yield pa.RecordBatch.from_arrays([batch["x"], batch["copies"], batch["weight"], squares, pa.ListArray.from_arrays(offsets, values)],
                                             ["x", "copies", "weight", "deviation", "values"])

    done = checkpoint(distinct.mapInArrow(project, "x array<long>, copies long, weight long, deviation decimal(38,0), values array<double>"))
    size = projection.shape[1]
    after = cross_products(done, "weight", size, lambda batch: matrix(batch["values"], size)) / max(n, 1) if size and n else np.zeros((0, 0))
    error = float(np.abs(after - np.eye(len(after))).max()) if len(after) else None

    # vectors with very many copies go to every task, so their rows stay where they are
    often = F.col("copies") * FREQUENT_SHARE > rows_in(distinct)
    found = done.select("x", "copies", "deviation", "values")
    frequent = F.broadcast(found.where(often))
    joined = rows.join(frequent, "x").union(rows.join(frequent.select("x"), "x", "left_anti").join(found.where(~often), "x").select("x", "vec_id", "copies", "deviation", "values"))
    shares = F.array(*(F.lit(float(v) / total if total > 0 else None).cast("double") for v in variance))
    return (joined.select("vec_id", "deviation", "values", F.posexplode(shares).alias("at", "explained"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation",
                    F.get("values", F.col("at")).alias("whitened"), "explained", F.lit(error).cast("double").alias("identity_error")))


def rows_in(distinct: DataFrame) -> int:
    return distinct.agg(F.sum("copies")).first()[0] or 0


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The eight leading whitened components of every embedding; a deviation beyond a long is null."""
    return whiten(read(spark, folder, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as bigint)"))
