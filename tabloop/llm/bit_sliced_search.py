"""Exact top-k by inner product over a bit-sliced index.

A block of vectors is stored as bitmaps, one per attribute and bit of its quantised value, one bit per row. A query adds
the bitmaps up with carry-save adders, weighted by its own bits, which gives the bits of all rows' approximate scores.
Reading these from the most significant slice downward finds the k-th best score; rows that are clearly worse go, and the
few at or above the boundary are scored exactly.

Queries meet vectors in blocks of bounded size, and each pair of blocks returns at most k rows per query.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloop.llm.tables import checkpoint, read

LEVEL_BITS = 6
VECTORS_PER_BLOCK = 1 << 15
QUERIES_PER_BLOCK = 1 << 10
SCALE = 1024


class BitSlices:
    """The index of one block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors.astype(np.int64)
        self.rows = len(vectors)
        self.low = int(self.vectors.min(initial=0))
        self.shift = max(0, int(self.vectors.max(initial=0) - self.low).bit_length() - LEVEL_BITS)
        levels = ((self.vectors - self.low) >> self.shift).astype(np.uint8).T
        self.words = -(-self.rows // 64)
        self.all = self.pack(np.ones((1, self.rows), bool))[0]
        self.slices = [self.pack((levels >> bit) & 1) for bit in range(LEVEL_BITS)]

    def pack(self, bits: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(bits), self.words * 64), bool)
        padded[:, :self.rows] = bits
        return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)

    def add_up(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices, lowest first, of each row's sum of |q| times its level, or the level's complement where q < 0."""
        columns: dict[int, list[np.ndarray]] = defaultdict(list)
        for attribute, weight in enumerate(query.tolist()):
            for bit in range(LEVEL_BITS):
                bitmap = self.slices[bit][attribute]
                if weight < 0:
                    bitmap = self.all & ~bitmap
                rest, place = abs(weight), bit
                while rest:
                    if rest & 1:
                        columns[place].append(bitmap)
                    rest, place = rest >> 1, place + 1
        sums, place = [], 0
        while columns:
            column = columns.pop(place, [])
            carries = columns[place + 1] if len(column) > 1 else []
            while len(column) > 1:
                a, b = column.pop(), column.pop()
                odd, carry = a ^ b, a & b
                if column:
                    c = column.pop()
                    carry |= odd & c
                    odd = odd ^ c
                column.insert(0, odd)
                carries.append(carry)
            sums.append(column[0] if column else np.zeros(self.words, np.uint64))
            place += 1
        return sums

    def top(self, query: np.ndarray, k: int) -> np.ndarray:
        """Rows that can be among the k best, ties at the boundary included."""
        sums = self.add_up(query)
        sure, tied, kth = np.zeros(self.words, np.uint64), self.all, 0
        for place in range(len(sums) - 1, -1, -1):  # the k-th best sum, from the most significant slice downward
            with_bit = tied & sums[place]
            if int(np.bitwise_count(sure | with_bit).sum()) >= k:
                tied, kth = with_bit, kth | 1 << place
            else:
                sure, tied = sure | with_bit, tied & ~sums[place]
        # a level stands for 2 ** shift values, so two sums can hide a difference of up to the sum of |q|
        bound = max(0, kth - int(np.abs(query).sum()))
        above, equal = np.zeros(self.words, np.uint64), self.all
        for place in range(max(len(sums), bound.bit_length()) - 1, -1, -1):
            bitmap = sums[place] if place < len(sums) else np.zeros(self.words, np.uint64)
            if bound >> place & 1:
                equal = equal & bitmap
            else:
                above, equal = above | equal & bitmap, equal & ~bitmap
        return np.flatnonzero(np.unpackbits((above | equal).view(np.uint8), bitorder="little")[:self.rows])


def best(vectors: np.ndarray, ids: np.ndarray, rows: np.ndarray, queries: np.ndarray, query_rows: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows of a block for each query but the query's own row; equal scores go to smaller ids."""
    index, found = BitSlices(vectors), []
    for query, own in zip(queries.astype(np.int64), query_rows):
        near = index.top(query, k + 1)
        near = near[rows[near] != own]
        scores = index.vectors[near] @ query
        chosen = np.lexsort((rows[near], ids[near], -scores))[:k]
        found.append(pd.DataFrame({"query_row": own, "vec_row": rows[near[chosen]], "vec_id": ids[near[chosen]], "score": scores[chosen]}))
    return pd.concat(found) if found else pd.DataFrame({name: np.zeros(0, np.int64) for name in ("query_row", "vec_row", "vec_id", "score")})


def quantised(embedding: Column) -> Column:
    """floor(SCALE * x) of each component; null for a vector that is null or has a null or non-finite component."""
    x = F.transform(embedding, lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(usable, F.transform(x, lambda v: F.floor(v * SCALE)))


def search(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row of `vectors` (vec_id, embedding) its k best other rows.

    Scores are inner products of quantised vectors; ties go to smaller ids, null ids come last. Vectors of another length
    than most, like null ones, take no part. Rows that repeat an id count as rows of their own.
    """
    rows = checkpoint(vectors.select("vec_id", quantised(F.col("embedding")).alias("levels"), F.coalesce(is_query, F.lit(False)).alias("is_query"))
                      .where("levels is not null and size(levels) > 0").withColumn("row", F.monotonically_increasing_id()))
    width = rows.groupBy(F.size("levels").alias("width")).count().orderBy(F.desc("count"), "width").first()
    rows = rows.where(F.size("levels") == (width.width if width else 0))
    n_rows, n_queries = rows.agg(F.count("*"), F.sum(F.col("is_query").cast("int"))).first()
    blocks, query_blocks = n_rows // VECTORS_PER_BLOCK + 1, (n_queries or 0) // QUERIES_PER_BLOCK + 1
    own = F.xxhash64("row")
    left = rows.select("row", F.coalesce("vec_id", F.lit(2 ** 63 - 1)).alias("id"), "levels", F.pmod(own, F.lit(blocks)).alias("block"),
                       F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("query_block"))
    right = rows.where("is_query").select("row", "levels", F.pmod(own, F.lit(query_blocks)).cast("int").alias("query_block"),
                                          F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))

    def meet(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({name: np.zeros(0, np.int64) for name in ("query_row", "vec_row", "vec_id", "score")})
        return best(np.stack(vectors["levels"]), vectors["id"].to_numpy(), vectors["row"].to_numpy(), np.stack(queries["levels"]), queries["row"].to_numpy(), k)

    found = left.groupBy("block", "query_block").cogroup(right.groupBy("block", "query_block")).applyInPandas(
        meet, "query_row long, vec_row long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "vec_row")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = rows.where("is_query").select(F.col("row").alias("query_row"), F.col("vec_id").alias("query_id"))
    return ranked.join(names, "query_row").select(F.col("query_id").cast("long"), "rank", F.when(F.col("vec_id") < 2 ** 63 - 1, F.col("vec_id")).alias("vec_id"), "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return search(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
