"""Packing tokenised documents into sequences of fixed length by bulk-synchronous best fit.

Each round deals the open documents, sorted by length, to shares of equal mix and bounded size. All shares sweep at the
same time: from the longest document down, each takes the smallest gap that holds it, so of several documents that want
one gap the higher-ranked gets it, and the gap shrinks at once. A document without a gap opens a sequence. Sequences
that stay at most half full are dissolved and meet those of the other shares in the next round, until one share is left.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.llm.tables import checkpoint, read
from tabloop.llm.token_counts import read_model

SHARE = 4096
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoder(model: bytes) -> tiktoken.Encoding:
    """A byte-level BPE from the JSON file of the tokenizers library, with that library's ids.

    Special tokens inside a text are special, as they are there by default.
    """
    content = json.loads(model)
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in the file
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(map(byte_of.__getitem__, piece)): number for piece, number in content["model"]["vocab"].items() if piece not in special}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def cut(ids: bytes, capacity: int) -> Iterator[tuple[int, int, int, int]]:
    """(piece, start, length, crc32) of a document's 32-bit ids; all pieces but the first are full."""
    total = len(ids) // 4
    first = (total - 1) % capacity + 1
    bounds = [0, *range(first, total + 1, capacity)]
    for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
        yield piece, start, end - start, zlib.crc32(ids[4 * start:4 * end])


def tokenise(docs: DataFrame, model: bytes, capacity: int, end_id: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of the pieces of every row of `docs` (doc_id, text).

    A document is its ids and `end_id`; a null or empty text is `end_id` alone.
    """
    ending = np.uint32(end_id).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(model)
        for batch in batches:
            documents = (known.encode_to_numpy(text or "", allowed_special="all").tobytes() + ending for text in batch["text"].to_pylist())
            rows = [(i, *piece) for i, ids in enumerate(documents) for piece in cut(ids, capacity)]
            row, *columns = map(pa.array, zip(*rows)) if rows else [pa.array([], "int64")] * 5
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(row), *(c.cast("int64") for c in columns)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece long, start long, length long, ids_crc32 long")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each document its sequence, named by the position of the first document in it, its offset and that sequence's fill."""
    gaps: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_gaps = 0  # bit g is set while a gap of g tokens is open
    sequence, offset, filled = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for document in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[document])
        fitting = open_gaps >> length
        if fitting:
            gap = length + (fitting & -fitting).bit_length() - 1
            into = gaps[gap].pop()
            if not gaps[gap]:
                open_gaps ^= 1 << gap
        else:
            gap, into = capacity, document
        sequence[document], offset[document] = into, capacity - gap
        filled[into] = capacity - gap + length
        if gap > length:
            gaps[gap - length].append(into)
            open_gaps |= 1 << (gap - length)
    return sequence, offset, filled[sequence]


def pack(pieces: DataFrame, capacity: int, share: int = SHARE) -> DataFrame:
    """`pieces` with sequence_id and offset; `length` lies between 1 and `capacity`.

    Every row is placed once, repeated rows too. The other columns stay; names ending in `__` are used on the way.
    """
    def sweep(rows: pd.DataFrame) -> pd.DataFrame:
        sequence, offset, filled = best_fit(rows["length"].to_numpy(), capacity)
        number = rows["number__"].to_numpy()
        return pd.DataFrame({"number__": number, "length": rows["length"], "sequence_id": number[sequence], "offset": offset, "filled__": filled})

    numbered = checkpoint(pieces.withColumn("number__", F.monotonically_increasing_id()))
    left, placed, shares = numbered.select("number__", "length"), [], None
    while shares != 1:
        shares = max(1, -(-left.count() // share))
        # rows of like length follow each other, so that every share gets the same mix
        ranked = left.repartitionByRange("length", "number__").sortWithinPartitions("length", "number__")
        dealt = ranked.withColumn("share__", F.pmod(F.monotonically_increasing_id(), F.lit(shares)))
        packed = checkpoint(dealt.groupBy("share__").applyInPandas(sweep, "number__ long, length long, sequence_id long, offset long, filled__ long"))
        half_empty = (2 * F.col("filled__") <= capacity) & F.lit(shares > 1)
        placed.append(packed.where(~half_empty))
        left = packed.where(half_empty).select("number__", "length")
    found = placed[0]
    for more in placed[1:]:
        found = found.union(more)
    return numbered.join(found.select("number__", "sequence_id", "offset"), "number__").drop("number__")


def packed_documents(spark: SparkSession, folder: str, model: str = "byte_bpe_50k.json", capacity: int = 2048) -> DataFrame:
    """All documents as pieces of at most `capacity` tokens, each with its sequence and its place there."""
    return pack(tokenise(read(spark, folder, "documents"), read_model(model), capacity), capacity)
