"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

A fingerprint sums up all word shingles of a text in 64 bits; similar texts differ in few of them. Fingerprints within
a few bits of each other are found through an index whose upper nodes are shared masked bit patterns:

1. The 64 bits are cut into blocks, two more than the allowed distance. Two close fingerprints agree on at least two
   whole blocks, so each fingerprint joins one upper node per pair of blocks, named by its bits under that mask.
2. Within an upper node fingerprints are sorted by Gray rank, which puts neighbours in bit space next to each other.
   Groups of consecutive ones form a tree; a node keeps the bits on which all its members agree.
3. Two tree nodes whose shared bits already differ too much are pruned with everything below them. Two nodes that can
   not differ too much, whatever the free bits are, are linked as a whole without visiting their members.

Only distinct fingerprints enter the index, so copies of one text cost one entry however many they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tabloop.llm.components import components
from tabloop.llm.tables import checkpoint, read

SEED = 42
FANOUT = 8
PAIRS_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text as a signed integer; 0 without words.

    ASCII letters are lower-cased, words split at ASCII white space. A bit is set if it is set in over half of the
    XXH64 hashes of all shingles, repeats included. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(shingle, SEED) for shingle in shingles], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = hashes[start:start + (1 << 14)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return of(text)


def masks(max_bits: int) -> list[int]:
    """One mask per pair of blocks, as signed integers: texts within `max_bits` agree under at least one."""
    cuts = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(cuts, cuts[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def tree(codes: np.ndarray, run: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Levels of (first child, bits set in all members, bits set in any), leaves first, one root per run at the end."""
    levels = [(np.arange(len(codes) + 1), codes, codes)]
    while len(run) > 1 and (run[1:] == run[:-1]).any():
        starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
        inside = np.arange(len(run)) - np.repeat(starts, np.diff(np.r_[starts, len(run)]))
        first = np.flatnonzero(inside % FANOUT == 0)
        _, every, some = levels[-1]
        levels.append((np.r_[first, len(run)], np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(some, first)))
        run = run[first]
    return levels


def close_pairs(codes: np.ndarray, run: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions within `max_bits` that connect all such pairs inside each run; codes are in Gray order."""
    levels = tree(codes, run)
    leaf = [np.arange(len(codes))]
    for first, *_ in levels[1:]:
        leaf.append(leaf[-1][first[:-1]])
    roots = np.arange(len(levels[-1][1]))
    work = [(len(levels) - 1, roots, roots)]
    while work:
        level, left, right = work.pop()
        if len(left) > PAIRS_AT_ONCE:
            work += [(level, left[i:i + PAIRS_AT_ONCE], right[i:i + PAIRS_AT_ONCE]) for i in range(0, len(left), PAIRS_AT_ONCE)]
            continue
        _, every, some = levels[level]
        apart = np.bitwise_count((every[left] & ~some[right]) | (every[right] & ~some[left]))
        at_most = np.bitwise_count((some[left] | some[right]) & ~(every[left] & every[right]))
        whole = at_most <= max_bits
        yield leaf[level][left[whole]], leaf[level][right[whole]]
        if level == 0:
            continue
        same = whole & (left == right)
        open_ = (apart <= max_bits) & ~whole
        first = levels[level][0]
        # members of a node that is close as a whole hang on its first member
        if same.any():
            low, high = leaf_range(levels, level, left[same])
            sizes = high - low
            members = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
            yield np.repeat(low, sizes), members
        joined = whole & (left != right)
        if joined.any():
            work.append((level, *(np.r_[left[joined], right[joined]],) * 2))
        left, right = left[open_], right[open_]
        a = first[left][:, None] + np.arange(FANOUT)
        b = first[right][:, None] + np.arange(FANOUT)
        a, b = np.broadcast_arrays(a[:, :, None], b[:, None, :])
        keep = (a < first[left + 1][:, None, None]) & (b < first[right + 1][:, None, None]) & (a <= b)
        if keep.any():
            work.append((level - 1, a[keep], b[keep]))


def leaf_range(levels: list, level: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low, high = nodes, nodes + 1
    for first, *_ in levels[level:0:-1]:
        low, high = first[low], first[high]
    return low, high


def forest(size: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each position the smallest position that the pairs connect it to."""
    root = np.arange(size)
    for left, right in pairs:
        while True:
            a, b = root[left], root[right]
            if (a == b).all():
                break
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root != root[root]).any():
                root = root[root]
    return root


def linked(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links of the fingerprints that share an upper node; a partition holds whole upper nodes, eight bytes an entry."""
    got = [(batch["mask"].to_numpy(), batch["code"].to_numpy()) for batch in batches]
    if not got:
        return
    mask, codes = (np.concatenate(column).astype(np.int64).view(np.uint64) for column in zip(*got))
    shared = codes & mask
    order = np.lexsort((gray_rank(codes), shared, mask))
    mask, codes, shared = mask[order], codes[order], shared[order]
    run = np.cumsum(np.r_[False, (mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])])
    several = np.bincount(run)[run] > 1
    codes, run = codes[several], run[several]
    if not len(codes):
        return
    root = forest(len(codes), close_pairs(codes, run, max_bits))
    moved = root != np.arange(len(root))
    signed = codes.view(np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(signed[moved]), pa.array(signed[root[moved]])], ["a", "b"])


def links(codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """(a, b) that connect all distinct fingerprints in column `code` within `max_bits` of each other."""
    nodes = codes.select("code", F.explode(F.array(*(F.lit(m) for m in masks(max_bits)))).alias("mask"))
    return (nodes.repartition("mask", F.col("code").bitwiseAND(F.col("mask")))
            .mapInArrow(lambda batches: linked(batches, max_bits), "a long, b long"))


def group_by_fingerprint(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """(code, component_id) for each distinct `code` of `prints` (id, code); component_id is the smallest id it reaches.

    Null ids take no part in the minimum; a group of nulls alone has a null component_id.
    """
    codes = checkpoint(prints.groupBy("code").agg(F.min("id").alias("id")))
    roots = checkpoint(components(links(codes, max_bits)))
    members = roots.join(codes, roots.node == codes.code)
    lowest = members.groupBy("root").agg(F.min("id").alias("low"))
    found = roots.join(lowest, "root").select(F.col("node").alias("code"), "low")
    return codes.join(found, "code", "left").select("code", F.coalesce("low", "id").alias("component_id"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3,
                    max_bits: int = 3) -> DataFrame:
    """(doc_id, code, component_id) per row of `docs`, repeated rows included."""
    prints = checkpoint(docs.select(F.col(doc_id).alias("id"), fingerprints(F.col(text), shingle_words).alias("code")))
    return prints.join(group_by_fingerprint(prints, max_bits), "code").select(F.col("id").alias("doc_id"), "code", "component_id")


def keep_one(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of `docs` per group of near duplicates, unchanged: that with the smallest id, nulls last.

    Of several rows with that id one stays. Columns ending in `__` are used on the way and must not exist.
    """
    order = F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.xxhash64(text))
    prints = checkpoint(docs.select(order.alias("order"), fingerprints(F.col(text), shingle_words).alias("code")))
    groups = group_by_fingerprint(prints.select(F.col("order").alias("id"), "code"), max_bits)
    chosen = groups.select(F.col("component_id").alias("order__")).distinct()
    return docs.withColumn("order__", order).join(chosen, "order__").dropDuplicates(["order__"]).select(docs.columns)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the smallest doc_id among its near duplicates."""
    found = near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
