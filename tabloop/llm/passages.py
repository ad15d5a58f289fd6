"""Removal of passages that an earlier document already has, by suffix arrays.

A byte goes if it lies in a string of `length` bytes that also starts in a document with a smaller id. Every such string
has an anchor that follows from its bytes alone: the smallest hash among its shorter substrings. So equal strings have
equal anchors in all documents, and:

1. groups of documents learn which of their anchors other texts have too (most have none and need no more work);
2. stretches of text with shared anchors go to the owner of the anchor. Each owner sorts the suffixes of its stretches
   by induced sorting, finds neighbours with `length` bytes in common and the smallest document id among them, and
   answers which strings go;
3. each group cuts the union of those strings out of its texts.

Copies of a whole text count once. An anchor in more than FREQUENT texts may stand in as many different surroundings,
so its strings go to owners one by one, by their own hash, and no owner gets them all.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabloop.llm.corpus_keys import ANSWERED, answers, apply_answers, group_documents, owner_bounds, shorten, totals
from tabloop.llm.hashing import Hashes, mix
from tabloop.llm.suffix_array import suffix_array
from tabloop.llm.tables import checkpoint, read

WIDTH = {"anchor": 6}
FREQUENT = 1000
STRINGS = 32  # at most so many neighbouring strings travel together, one bit each in the answer
MANY_COPIES = 100_000
LAST = np.iinfo(np.int64).max
END = 0xFF  # no byte of UTF-8
SLICE = 1 << 16


@dataclass
class Stretches:
    """Runs of neighbouring strings with one anchor: first start, number of strings, text number and key."""

    start: np.ndarray
    count: np.ndarray
    text: np.ndarray
    key: np.ndarray

    def take(self, chosen: np.ndarray) -> Stretches:
        return Stretches(self.start[chosen], self.count[chosen], self.text[chosen], self.key[chosen])


@dataclass
class Texts:
    """The distinct texts of a group, by smallest id, in one array with a byte END behind each."""

    ids: np.ndarray
    keys: list
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray


def distinct_texts(table: pa.Table) -> Texts:
    lowest: dict[str, int] = {}
    key_of: dict[str, str] = {}
    for doc, key, text in zip(*(table[name].to_pylist() for name in ("id", "key", "text"))):
        lowest[text] = min(lowest.get(text, LAST), doc)
        key_of[text] = key
    ordered = sorted(lowest, key=lambda text: (lowest[text], text))
    raw = [text.encode("utf-8", "surrogatepass") for text in ordered]
    end = np.cumsum([len(x) + 1 for x in raw], dtype=np.int64) - 1
    start = np.r_[0, end[:-1] + 1].astype(np.int64)[:len(end)]
    data = np.frombuffer(bytes([END]).join([*raw, b""]), np.uint8)
    return Texts(np.array([lowest[text] for text in ordered], np.int64), [key_of[text] for text in ordered], data, start, end)


def stretches(texts: Texts, hashes: Hashes, length: int) -> Stretches:
    """All strings of `length` bytes inside the texts, by anchor."""
    gram = length // 2
    window, parts, first = length - gram + 1, [], 0
    while first < len(texts.end):
        last = max(first + 1, int(np.searchsorted(texts.end, texts.start[first] + SLICE)))
        base, stop = int(texts.start[first]), int(texts.end[last - 1])
        if stop - base >= length:
            lowest, wide = hashes.grams(gram, base, stop), 1
            while wide < window:
                step = min(wide, window - wide)
                lowest, wide = np.minimum(lowest[:-step], lowest[step:]), wide + step
            bounds = np.zeros(len(lowest) + 1, np.int32)
            long_enough = texts.end[first:last] - texts.start[first:last] >= length
            bounds[texts.start[first:last][long_enough] - base] += 1
            bounds[texts.end[first:last][long_enough] - base - length + 1] -= 1
            inside = np.cumsum(bounds[:-1]).astype(bool)
            new = np.flatnonzero(np.r_[True, (lowest[1:] != lowest[:-1]) | (inside[1:] != inside[:-1])])
            count = np.diff(np.r_[new, len(lowest)])
            new, count = new[inside[new]], count[inside[new]]
            pieces = -(-count // STRINGS)
            number = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = np.repeat(new, pieces) + number * STRINGS
            parts.append((start + base, np.minimum(STRINGS, np.repeat(count, pieces) - number * STRINGS), lowest[start]))
        first = last
    start, count, key = (np.concatenate(column) for column in zip(*parts)) if parts else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))
    # the smallest of many hashes is small; mixing spreads the anchors evenly over the owners
    return Stretches(start, count, np.searchsorted(texts.end, start), shorten(mix(key), WIDTH["anchor"]))


def anchors(table: pa.Table, length: int) -> dict:
    """Distinct anchors of a group and the number of its distinct texts that have each."""
    texts = distinct_texts(table)
    order, starts, numbers = by_key(found := stretches(texts, Hashes(texts.data), length))
    return {"anchor": (found.key[order[starts]], numbers)}


def by_key(found: Stretches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order by key, where each key begins in it, and in how many texts it is."""
    order = np.argsort(found.key, kind="stable")
    if not len(order):
        return order, order, order
    key, text = found.key[order], found.text[order]
    new_key = np.r_[True, key[1:] != key[:-1]]
    new_text = new_key | np.r_[True, text[1:] != text[:-1]]
    starts = np.flatnonzero(new_key)
    return order, starts, np.add.reduceat(new_text.astype(np.int64), starts)


def shared(table: pa.Table, received: pa.Table, length: int) -> tuple[Texts, Stretches, np.ndarray, np.ndarray]:
    """The group's texts, its stretches whose anchor several texts have, and for each the number of its content;
    then one stretch for each content, the first, in the order of owners."""
    texts = distinct_texts(table)
    hashes = Hashes(texts.data)
    found = stretches(texts, hashes, length)
    order, starts, own = by_key(found)
    total = apply_answers(answers(received, "anchor", WIDTH["anchor"])[:2], found.key[order[starts]], own)
    total = np.repeat(total, np.diff(np.r_[starts, len(order)]))
    rest, many = found.take(order[(total > 1) & (total <= FREQUENT)]), found.take(order[total > FREQUENT])
    number = np.arange(many.count.sum()) - np.repeat(np.cumsum(many.count) - many.count, many.count)
    single = np.repeat(many.start, many.count) + number
    found = Stretches(np.r_[rest.start, single], np.r_[rest.count, np.ones(len(single), np.int64)], np.r_[rest.text, np.repeat(many.text, many.count)],
                      np.r_[rest.key, shorten(hashes.spans(single, single + length), WIDTH["anchor"])])
    content = hashes.spans(found.start, found.start + found.count + length - 1)
    order = np.lexsort((found.start, content, found.key))
    found, content = found.take(order), content[order]
    new = np.r_[True, (found.key[1:] != found.key[:-1]) | (content[1:] != content[:-1])][:len(content)]
    return texts, found, np.cumsum(new) - 1, np.flatnonzero(new)


SENT = pa.schema([("group", pa.int32()), ("owner", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary()), ("ids", pa.binary()), ("contents", pa.binary())])


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [start, start + size), one range after the other."""
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - start, size)


def send(table: pa.Table, received: pa.Table, length: int, owners: int) -> pa.Table:
    texts, found, _, first = shared(table, received, length)
    chosen = found.take(first)
    at, rows = owner_bounds(chosen.key, owners), []
    for owner, (a, b) in enumerate(zip(at, at[1:])):
        if a == b:
            continue
        contents = texts.data[ranges(chosen.start[a:b], chosen.count[a:b] + length - 1)]
        rows.append((table["group"][0].as_py(), owner, chosen.key[a:b].tobytes(), chosen.count[a:b].astype(np.uint8).tobytes(),
                     texts.ids[chosen.text[a:b]].tobytes(), zlib.compress(contents.tobytes(), 1)))
    return table_of(rows, SENT)


def table_of(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table(dict(zip(schema.names, zip(*rows))), schema) if rows else schema.empty_table()


def earliest(data: np.ndarray, starts: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """For the string at each of `starts` the smallest of `ids` among equal strings."""
    place = np.full(len(data), -1)
    place[starts] = np.arange(len(starts))
    order = place[suffix_array(data, length)]
    order = order[order >= 0]
    # the common prefix of each string with its predecessor in the array, permuted back to text order
    before = np.full(len(starts), -1)
    before[order[1:]] = order[:-1]
    strings = Hashes(data).spans(starts, starts + length)
    common = (before >= 0) & (strings == strings[before])
    runs = np.flatnonzero(~common[order])
    lowest = np.minimum.reduceat(ids[order], runs)
    found = np.empty(len(starts), np.int64)
    found[order] = np.repeat(lowest, np.diff(np.r_[runs, len(order)]))
    return found


def judge(table: pa.Table, length: int) -> pa.Table:
    """An owner's answers: for each stretch sent to it one bit for each string that an earlier document has."""
    def column(name: str, kind: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(x, kind) for x in table[name].to_pylist()])

    key, count, ids = column("keys", np.uint64), column("counts", np.uint8).astype(np.int64), column("ids", np.int64)
    data = np.frombuffer(b"".join(map(zlib.decompress, table["contents"].to_pylist())), np.uint8)
    size = count + length - 1
    start = np.cumsum(size) - size
    gone = np.zeros(len(key), "<u4")
    if len(key):
        content = Hashes(data).spans(start, start + size)
        order = np.lexsort((ids, content, key))
        new = np.r_[True, (key[order][1:] != key[order][:-1]) | (content[order][1:] != content[order][:-1])]
        one = order[new]  # of equal stretches the one with the smallest id
        same = np.empty(len(key), np.int64)
        same[order] = np.cumsum(new) - 1
        lowest = np.repeat(ids[one], count[one])
        offset = np.cumsum(count[one]) - count[one]
        several = np.bincount(np.unique(key[one], return_inverse=True)[1])[np.unique(key[one], return_inverse=True)[1]] > 1
        mixed = one[several]
        if len(mixed):  # different stretches around one anchor can still share strings
            spread = size[mixed] + 1
            begin = np.cumsum(spread) - spread
            joined = np.full(spread.sum(), END, np.uint8)
            joined[ranges(begin, size[mixed])] = data[ranges(start[mixed], size[mixed])]
            lowest[ranges(offset[several], count[mixed])] = earliest(joined, ranges(begin, count[mixed]), np.repeat(ids[mixed], count[mixed]), length)
        for bit in range(STRINGS):
            has = np.flatnonzero(count > bit)
            gone[has] |= (lowest[offset[same[has]] + bit] < ids[has]).astype("<u4") << np.uint32(bit)
    rows, begin = [], 0
    for group, keys in zip(table["group"].to_pylist(), table["keys"].to_pylist()):
        end = begin + len(keys) // 8
        rows.append((group, "gone", b"", gone[begin:end].tobytes(), table["owner"][0].as_py(), 0))
        begin = end
    return table_of(rows, ANSWERED)


def cut(table: pa.Table, received: pa.Table, length: int, kept: Callable[[bytes], object]) -> list[tuple]:
    """(key, smallest id, removed bytes, removed runs, kept(rest)) of each distinct text of a group."""
    texts, found, content, first = shared(table, received, length)
    verdicts = sorted((row["n_keys"], row["numbers"]) for row in received.filter(pa.compute.equal(received["kind"], "gone")).to_pylist())
    gone = np.frombuffer(b"".join(x for _, x in verdicts), "<u4").astype(np.int64)[content]
    sent_for = texts.ids[found.text[first]][content]
    gone = np.where(texts.ids[found.text] > sent_for, (1 << found.count) - 1, gone)  # the one sent is itself earlier
    edges = np.zeros(len(texts.data) + 1, np.int32)
    for bit in range(STRINGS):
        start = found.start[(gone >> bit) & 1 == 1] + bit
        np.add.at(edges, start, 1)
        np.add.at(edges, start + length, -1)
    removed = np.cumsum(edges[:-1]) > 0
    begins = removed & ~np.r_[False, removed[:-1]][:len(removed)]
    rows = []
    for number, (doc, key, start, end) in enumerate(zip(texts.ids.tolist(), texts.keys, texts.start.tolist(), texts.end.tolist())):
        out = removed[start:end]
        n_removed = int(out.sum())
        part = texts.data[start:end]
        rows.append((key, doc, n_removed, int(begins[start:end].sum()), kept((part[~out] if n_removed else part).tobytes())))
    return rows


def repeated_passages(docs: DataFrame, length: int = 50, digest: bool = False) -> DataFrame:
    """(key, first_id, n_removed, n_spans, kept) per distinct text of `docs` (id, key, text); `key` names the text.

    `kept` is what is left of the text, or its SHA-256 with `digest`. It holds for rows whose id is the text's smallest;
    all others are copies. Ids are not null, and texts of rows with one id are never earlier than each other.
    """
    counts = docs.groupBy("key").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    limit = docs.count() / MANY_COPIES
    frequent = counts.where((F.col("copies") > 1) & (F.col("copies") > limit))  # fewer than MANY_COPIES rows
    once = docs.join(F.broadcast(frequent.select("key", "first_id")), "key", "left").where("first_id is null or first_id = id").drop("first_id")
    groups = group_documents(once, ["key"])
    answered = "group int, kind string, keys binary, numbers binary, n_keys long, n_total long"
    known = checkpoint(totals(groups, lambda table: anchors(table, length), WIDTH, lambda kind, sent, total, groups_with: total > sent))
    # as many owners as groups, so that an owner's share doesn't grow with the corpus
    owners = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), (known.agg(F.max("group")).first()[0] or 0) + 1)
    sent = groups.groupBy("group").cogroup(known.groupBy("group")).applyInArrow(
        lambda table, received: send(table, received, length, owners), "group int, owner int, keys binary, counts binary, ids binary, contents binary")
    verdicts = sent.groupBy("owner").applyInArrow(lambda table: judge(table, length), answered)

    def finish(table: pa.Table, received: pa.Table) -> pa.Table:
        return table_of(cut(table, received, length, (lambda rest: hashlib.sha256(rest).hexdigest().encode()) if digest else bytes), CUT)

    return groups.groupBy("group").cogroup(known.union(verdicts).groupBy("group")).applyInArrow(
        finish, "key string, first_id long, n_removed long, n_spans long, kept binary")


CUT = pa.schema([("key", pa.string()), ("first_id", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])


def keyed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, key, text) for repeated_passages: null texts are empty, and null ids come after all others."""
    found = F.coalesce(F.col(text), F.lit(""))
    return docs.select(F.coalesce(F.col(doc_id), F.lit(LAST)).alias("id"), F.sha2(found, 256).alias("key"), found.alias("text"))


def remove_passages(docs: DataFrame, length: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of `docs` without repeated passages in `text`; rows of which nothing is left go.

    A character cut in the middle goes as a whole. Columns ending in `__` are used on the way and must not exist.
    """
    found = repeated_passages(keyed(docs, doc_id, text), length)
    left = found.select(F.col("key").alias("key__"), F.col("first_id").alias("first__"), F.when(F.col("n_removed") > 0, readable("kept")).alias("left__"))
    rows = docs.withColumn("key__", F.sha2(F.coalesce(text, F.lit("")), 256)).join(left, "key__")
    copy = (F.coalesce(doc_id, F.lit(LAST)) > F.col("first__")) & (F.octet_length(text) >= length)
    emptied = copy | (F.length("left__") == 0)
    return rows.where(~F.coalesce(emptied, F.lit(False))).withColumn(text, F.coalesce("left__", text)).select(docs.columns)


@F.pandas_udf(StringType())
def readable(parts: pd.Series) -> pd.Series:
    return pd.Series([None if part is None else bytes(part).decode("utf-8", "ignore") for part in parts], dtype=object)


def document_passages(spark: SparkSession, folder: str, length: int = 50) -> DataFrame:
    """Bytes and runs that repeated passages take from every document, and a digest of what is left."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = repeated_passages(keyed(docs), length, digest=True)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("key")).join(found, "key")
    copy = F.coalesce("doc_id", F.lit(LAST)) > F.col("first_id")
    whole = copy & (F.col("n_bytes") >= length)
    return rows.select(
        "doc_id", "n_bytes", F.when(whole, F.col("n_bytes")).otherwise(F.col("n_removed")).alias("n_removed"),
        F.when(whole, F.lit(1).cast("long")).otherwise(F.col("n_spans")).alias("n_spans"),
        F.when(whole, F.sha2(F.lit(""), 256)).otherwise(F.col("kept").cast("string")).alias("kept_sha256"))
