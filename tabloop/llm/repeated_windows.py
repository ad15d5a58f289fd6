"""Removal of word windows that an earlier document already has, found through difference-cover anchors.

A word goes if it lies in a window of `length` words that also starts in a document with a smaller id. Looking up every
window of the corpus would cost one row per word. Instead only positions of a difference cover are looked up at first:
a set of positions, repeated with a period, in which any two places in any two documents have a common distance to the
next one. So two equal windows always hold an equal shorter run of words, an anchor, that begins at a cover position in
both. Only around anchors that several documents have, whole windows are compared, which extends the match.

Documents travel in packs of bounded size. A pack asks about each distinct anchor or window once, whichever of its
documents have it, so that a passage in a third of all documents costs one row per pack.

Windows are equal if their 64-bit hashes are. In W compared windows about W ** 2 / 2 ** 65 differ from their match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabloop.llm.hashing import Hashes
from tabloop.llm.tables import checkpoint, read

# Perfect difference sets: every distance below the period occurs between two members, modulo the period.
COVERS = {1: (0,), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18), 57: (0, 1, 3, 13, 32, 36, 43, 52)}
LAST = np.iinfo(np.int64).max
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PACK_BYTES = 1 << 21
MANY_COPIES = 100_000


def period_for(length: int) -> int:
    """The longest period that leaves anchors of over a third of a window."""
    return max(period for period in COVERS if 3 * (length - period + 1) > length)


class Words:
    """The words of several texts in a row: each text's first word and number of words, and hashes of word sequences.

    `data` has the bytes of all texts, each with white space behind it, and `sizes` how many these are.
    """

    def __init__(self, data: np.ndarray, sizes: np.ndarray):
        space = IS_SPACE[data]
        before = np.r_[True, space[:-1]][:len(space)]
        start, end = np.flatnonzero(before & ~space), np.flatnonzero(~before & space)
        upto = np.searchsorted(start, np.cumsum(sizes))
        self.count = np.diff(upto, prepend=0)
        self.first = upto - self.count
        self.text = np.repeat(np.arange(len(sizes)), self.count)
        self.place = np.arange(len(start)) - self.first[self.text]
        self.left = self.count[self.text] - self.place  # words from here to the end of the text
        self.sequences = Hashes(Hashes(data).spans(start, end))

    def hashes(self, start: np.ndarray, size: int) -> np.ndarray:
        return self.sequences.spans(start, start + size).view(np.int64)

    def marked(self, start: np.ndarray, before: int, after: int) -> np.ndarray:
        """Whether each word lies from `before` words before to `after` words after one of `start`, in the same text."""
        edges = np.zeros(len(self.text) + 1, np.int64)
        np.add.at(edges, start - np.minimum(before, self.place[start]), 1)
        np.add.at(edges, start + np.minimum(after + 1, self.left[start]), -1)
        return np.cumsum(edges[:-1]) > 0


@dataclass
class Pack:
    """Several documents with their words, and the starts and hashes of their anchors and windows."""

    row: dict
    length: int

    def __post_init__(self):
        self.ids, self.is_copy, self.sizes = (np.array(self.row[name]) for name in ("ids", "is_copy", "sizes"))
        self.data = np.frombuffer(pa.decompress(self.row["texts"], int(self.sizes.sum()), "zstd", asbytes=True), np.uint8)
        self.words = Words(self.data, self.sizes)
        self.open = ((self.words.count >= self.length) & ~self.is_copy)[self.words.text]

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        period = period_for(self.length)
        in_cover, size = np.isin(np.arange(period), COVERS[period]), self.length - period + 1
        start = np.flatnonzero(self.open & in_cover[self.words.place % period] & (self.words.left >= size))
        return start, self.words.hashes(start, size)

    def windows(self, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All windows that hold an anchor of which other documents have the hash, or several of the pack."""
        start, found = self.anchors()
        order = np.lexsort((start, found))
        again = found[order][1:] == found[order][:-1]
        several = np.zeros(len(start), bool)
        several[order] = np.r_[False, again][:len(start)] | np.r_[again, False][:len(start)]
        start = start[several | np.isin(found, shared)]
        start = np.flatnonzero(self.words.marked(start, period_for(self.length) - 1, 0) & (self.words.left >= self.length))
        return start, self.words.hashes(start, self.length)

    def earliest(self, start: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes, the smallest id of the pack's documents with each, and for each start the place of its hash."""
        ids = self.ids[self.words.text[start]]
        order = np.lexsort((ids, found))
        new = np.r_[True, found[order][1:] != found[order][:-1]][:len(order)]
        at = np.empty(len(order), np.int64)
        at[order] = np.cumsum(new) - 1
        return found[order][new], ids[order][new], at

    def without(self, shared: np.ndarray, earlier: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Words, removed words and the text left of each document; documents outside have the windows `earlier` before."""
        start, found = self.windows(shared)
        distinct, lowest, at = self.earliest(start, found)
        gone = np.isin(distinct, earlier)[at] | (lowest[at] < self.ids[self.words.text[start]])
        removed = self.words.marked(start[gone], 0, self.length - 1) | (self.is_copy & (self.words.count >= self.length))[self.words.text]
        ends, left = np.cumsum(self.sizes), []
        for begin, end, first, count in zip((ends - self.sizes).tolist(), ends.tolist(), self.words.first.tolist(), self.words.count.tolist()):
            words = self.data[begin:end].tobytes().split()
            left.append(b" ".join(compress(words, (~removed[first:first + count]).tolist())).decode("utf-8", "surrogatepass"))
        return self.words.count, np.bincount(self.words.text[removed], minlength=len(self.ids)), left


def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents (doc_id, id, is_copy, text) in packs of about PACK_BYTES bytes of text; one longer text stays whole."""
    for batch in batches:
        raw = [text.encode("utf-8", "surrogatepass") + b" " for text in batch["text"].to_pylist()]
        pack = np.cumsum(list(map(len, raw))) // PACK_BYTES
        bounds = np.r_[0, np.flatnonzero(np.diff(pack)) + 1, len(pack)] if len(pack) else [0]
        for start, end in zip(bounds, bounds[1:]):
            part = batch.slice(start, end - start)
            columns = {name: pa.array([part[of].to_pylist()], pa.list_(part[of].type)) for name, of in (("doc_ids", "doc_id"), ("ids", "id"), ("is_copy", "is_copy"))}
            yield pa.RecordBatch.from_pydict({**columns, "sizes": [list(map(len, raw[start:end]))], "texts": [pa.compress(b"".join(raw[start:end]), "zstd", asbytes=True)]})


def ask(packed: DataFrame, find: Callable[[dict], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """(pack, hash, lowest): the distinct hashes that `find` gives for each pack, each with a document id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found, lowest = find(row)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), row["pack"])), pa.array(found), pa.array(lowest)], ["pack", "hash", "lowest"])

    return packed.mapInArrow(run, "pack long, hash long, lowest long")


def answer(asked: DataFrame, condition: Column, name: str) -> DataFrame:
    """The hashes of each pack for which `condition` holds, as one array; a pack's distinct hashes are bounded by its size."""
    return asked.where(condition).groupBy("pack").agg(F.collect_list("hash").alias(name))


def remove_windows(docs: DataFrame, length: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, text) per row of `docs` (doc_id, text): `text` has the words left, joined by one space.

    Words are runs of anything but ASCII white space. Null and empty texts have none. Null ids come after all others;
    rows with one id are never earlier than each other. Texts shorter than `length` words stay whole. A task holds about
    50 bytes per byte of its longest text.
    """
    text, number = F.coalesce("text", F.lit("")), F.coalesce("doc_id", F.lit(LAST)).cast("long")
    rows = docs.select("doc_id", number.alias("id"), F.sha2(text, 256).alias("content"), text.alias("text"))
    # whole texts with many copies are settled at once: fewer than MANY_COPIES texts can have so many
    copies = rows.groupBy("content").agg(F.count("*").alias("copies"), F.min("id").alias("original"))
    frequent = copies.where((F.col("copies") > 1) & (F.col("copies") > docs.count() / MANY_COPIES)).select("content", "original")
    rows = rows.join(F.broadcast(frequent), "content", "left").select("doc_id", "id", F.coalesce(F.col("original") < F.col("id"), F.lit(False)).alias("is_copy"), "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    packed = checkpoint(rows.mapInArrow(packs, f"doc_ids array<{kind}>, ids array<long>, is_copy array<boolean>, sizes array<long>, texts binary")
                        .withColumn("pack", F.monotonically_increasing_id()))
    same = Window.partitionBy("hash")  # at most one row per pack

    def anchors(row: dict) -> tuple[np.ndarray, np.ndarray]:
        found = np.unique(Pack(row, length).anchors()[1])
        return found, np.zeros(len(found), np.int64)

    def windows(row: dict) -> tuple[np.ndarray, np.ndarray]:
        pack = Pack(row, length)
        return pack.earliest(*pack.windows(hashes(row["shared"])))[:2]

    shared = answer(ask(packed, anchors).withColumn("packs", F.count("*").over(same)), F.col("packs") > 1, "shared")
    known = packed.join(shared, "pack", "left")
    earlier = answer(ask(known, windows).withColumn("earliest", F.min("lowest").over(same)), F.col("earliest") < F.col("lowest"), "earlier")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(batch.to_pylist()):
                count, removed, left = Pack(row, length).without(hashes(row["shared"]), hashes(row["earlier"]))
                yield pa.RecordBatch.from_arrays([batch["doc_ids"][at].values, pa.array(count), pa.array(removed), pa.array(left)], ["doc_id", "n_words", "n_removed", "text"])

    return known.join(earlier, "pack", "left").mapInArrow(finish, f"doc_id {kind}, n_words long, n_removed long, text string")


def hashes(found: list[int] | None) -> np.ndarray:
    return np.array(found or [], np.int64)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words that windows of 50 words from earlier documents take from every document, and a digest of what is left."""
    return remove_windows(read(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
