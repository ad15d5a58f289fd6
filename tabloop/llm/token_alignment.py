"""Alignment of two tokenizers: which tokens of one cover the same bytes of a text as which tokens of the other.

A model's figures for one vocabulary (probabilities, embeddings, losses) can be carried over to another where tokens
overlap. Each text is cut into units between which neither tokenizer merges, and each distinct unit is aligned once:
character offsets of the one and byte spans of the other are the coarse cuts, and where several tokens share a
character, their decoded bytes tell how far each one reaches.

How many documents link each pair of tokens is counted over the whole corpus. Slices of documents keep their links
packed and ask for the figures of their own distinct pairs, so that a pair in every document costs one row per slice.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabloop.llm.slices import slices
from tabloop.llm.tables import checkpoint, read
from tabloop.llm.token_counts import LATIN, SPACE, never_merged_over, read_model

# a word before common punctuation, a space or a line break, or anything up to a space or line break that follows other text
UNIT = re.compile(rf" *[{LATIN}]+(?=[ \n.,;:!?]|\Z)|\s*\S+(?:[^\S \n]\s*(?:\S+|\Z))*|\s+")
BYTE_PIECE = re.compile("<0x([0-9A-F]{2})>")
REMEMBERED = 1 << 19
SLICE_CHARACTERS = 1 << 21
COLUMNS = ("n_a", "n_b", "n_groups", "n_links")


def flat(parts: Iterable[Iterable[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(parts), np.int64)


def ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All numbers of the ranges [start, start + size), one range after the other."""
    return np.arange(size.sum()) - np.repeat(np.cumsum(size) - size - start, size)


@dataclass
class Tokens:
    """The tokens of one tokenizer in several units: ids, the unit of each, and where each ends in the units' joined bytes."""

    ids: np.ndarray
    unit: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, ids: list[list[int]], span_ends: np.ndarray, sizes: np.ndarray, units: list[str], base: np.ndarray) -> Tokens:
        """Spans give the ends in units without multibyte characters; elsewhere several tokens can share a character, and
        their decoded bytes, `sizes` by id, say how far each one reaches."""
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        found, unit = flat(ids), np.repeat(np.arange(len(ids)), count)
        reach = np.cumsum(sizes[found])
        reach = reach - np.repeat(np.r_[0, reach][np.cumsum(count) - count], count)
        return cls(found, unit, base[unit] + np.where(np.fromiter(map(str.isascii, units), bool, len(units))[unit], span_ends, reach))


class Aligner:
    """Aligned units of text, by content; forgets them when there are too many."""

    def __init__(self, model_a: bytes, model_b: bytes):
        self.a = Tokenizer.from_buffer(model_a)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model_b)
        pieces = self.b.id_to_piece(list(range(self.b.get_piece_size())))
        byte_pieces = [BYTE_PIECE.fullmatch(piece) if self.b.is_byte(i) else None for i, piece in enumerate(pieces)]
        if not never_merged_over([piece for i, piece in enumerate(pieces) if not (byte_pieces[i] or self.b.is_control(i) or self.b.is_unknown(i))]):
            raise ValueError("this vocabulary merges over the cuts between units")
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that stand for themselves in a byte-level vocabulary
        byte_of = {chr(i): i for i in plain} | {chr(256 + n): i for n, i in enumerate(sorted(set(range(256)) - set(plain)))}
        added = {token["content"] for token in json.loads(model_a)["added_tokens"]}
        by_id = {number: piece for piece, number in self.a.get_vocab().items()}
        self.bytes_a = [b"" if by_id.get(i, "") in added else bytes(byte_of[c] for c in by_id.get(i, "")) for i in range(max(by_id) + 1)]
        self.bytes_b = [bytes([int(found[1], 16)]) if found else piece.replace(SPACE, " ").encode() for piece, found in zip(pieces, byte_pieces)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, known))) for known in (self.bytes_a, self.bytes_b))
        self.names = np.array([str(i) for i in range(max(len(self.bytes_a), len(self.bytes_b)))], object)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str | None] = []  # None where the tokens' bytes aren't those of the text
        self.counts, self.pairs = np.zeros((0, len(COLUMNS)), np.int64), np.zeros(0, np.int64)

    def learn(self, units: list[str]) -> None:
        found_a = self.a.encode_batch(units, add_special_tokens=False)
        # after a line break nothing is put in front; its two tokens and its byte don't count
        found_b = self.b.encode(["\n" + unit for unit in units], return_type="offset_mapping", return_bytes=True, num_threads=1)
        raw = [unit.encode() for unit in units]
        ids_a, ids_b = [found.ids for found in found_a], [found["ids"][2:] for found in found_b]
        same = [b"".join(map(self.bytes_a.__getitem__, a)) == b"".join(map(self.bytes_b.__getitem__, b)) == text for a, b, text in zip(ids_a, ids_b, raw, strict=True)]
        self.known.update(zip(units, range(len(self.known), len(self.known) + len(units))))
        kept = list(compress(range(len(units)), same))
        good = [units[i] for i in kept]
        size = np.array([len(raw[i]) for i in kept], np.int64)
        base = np.cumsum(size) - size
        a = Tokens.of([ids_a[i] for i in kept], flat((end for _, end in found_a[i].offsets) for i in kept), self.sizes_a, good, base)
        b = Tokens.of([ids_b[i] for i in kept], flat((end - 1 for _, end in found_b[i]["offsets"][2:]) for i in kept), self.sizes_b, good, base)
        # between neighbouring ends of either tokenizer lie the bytes that one pair of tokens shares
        ends = np.union1d(a.end, b.end)
        link_a, link_b = np.searchsorted(a.end, ends), np.searchsorted(b.end, ends)
        common = np.intersect1d(a.end, b.end, assume_unique=True)
        last_a, last_b = np.searchsorted(a.end, common), np.searchsorted(b.end, common)
        counts = np.zeros((len(units), len(COLUMNS)), np.int64)
        for column, unit in enumerate((a.unit, b.unit, a.unit[last_a], a.unit[link_a])):
            counts[kept, column] = np.bincount(unit, minlength=len(kept))
        texts = np.empty(2 * (len(a.ids) + len(b.ids)), object)  # each token's id and the sign behind it, group by group
        before_a, before_b = np.searchsorted(common, a.end), np.searchsorted(common, b.end)
        at_a = np.arange(len(a.ids)) + np.r_[0, last_b + 1][before_a]
        at_b = np.arange(len(b.ids)) + (last_a + 1)[before_b]
        texts[2 * at_a], texts[2 * at_b] = self.names[a.ids], self.names[b.ids]
        texts[2 * at_a + 1] = texts[2 * at_b + 1] = ","
        texts[2 * at_a[last_a] + 1], texts[2 * at_b[last_b] + 1] = "|", ";"
        upto = 2 * np.cumsum(counts[kept, 0] + counts[kept, 1])
        texts, strings = texts.tolist(), [None] * len(units)
        for unit, begin, end in zip(kept, [0, *upto.tolist()], upto.tolist()):
            strings[unit] = "".join(texts[begin:end])
        self.groups += strings
        self.counts = np.concatenate([self.counts, counts])
        self.pairs = np.concatenate([self.pairs, a.ids[link_a] * len(self.bytes_b) + b.ids[link_b]])

    def documents(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray]:
        """COLUMNS and a digest of the groups of each text, and the linked pairs of all texts, one after the other."""
        if len(self.known) > REMEMBERED:
            self.forget()
        units = [UNIT.findall(" " + text) if text else [] for text in texts]
        for part in slices(sorted(set().union(*units) - self.known.keys()), 1 << 18):
            self.learn(part)
        numbers = [list(map(self.known.__getitem__, part)) for part in units]
        groups = [list(map(self.groups.__getitem__, part)) for part in numbers]
        numbers = [[] if None in found else part for part, found in zip(numbers, groups)]
        digests = [hashlib.sha256("".join(found)[:-1].encode()).hexdigest() if part else "" for part, found in zip(numbers, groups)]
        used = flat(numbers)
        total = np.r_[np.zeros((1, len(COLUMNS)), np.int64), np.cumsum(self.counts[used], axis=0)]
        upto = np.cumsum([0, *map(len, numbers)])
        links = self.counts[:, -1]
        return total[upto[1:]] - total[upto[:-1]], digests, self.pairs[ranges((np.cumsum(links) - links)[used], links[used])]


@lru_cache(maxsize=1)
def aligner(model_a: bytes, model_b: bytes) -> Aligner:
    return Aligner(model_a, model_b)


def packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "lz4", asbytes=True)


def unpacked(data: bytes, size: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, size * np.dtype(kind).itemsize, "lz4", asbytes=True), kind) if size else np.zeros(0, kind)


def align_tokens(docs: DataFrame, model_a: bytes, model_b: bytes) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) per row of `docs` (doc_id, text).

    `model_a` is a byte-level BPE of the tokenizers library and gets a space in front of the text, `model_b` a
    sentencepiece model that adds one itself. Strings of special tokens are plain text. A pair's count is the number of
    rows that link it. Texts that are null or empty, or that a tokenizer changes (so that its tokens' bytes differ from
    the text's), have no tokens: their counts are 0 and their digest is empty. A task holds about 60 bytes per byte of
    its longest text.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = aligner(model_a, model_b)
        for batch in batches:
            begin = 0
            for texts in slices(batch["text"].to_pylist(), SLICE_CHARACTERS):
                counts, digests, pairs = known.documents(texts)
                distinct, at = np.unique(pairs, return_inverse=True)
                row = np.repeat(np.arange(len(texts)), counts[:, -1])
                # each document's distinct links, and how often it has each
                links, times = np.unique(row * max(len(distinct), 1) + at, return_counts=True)
                held = np.bincount(links % max(len(distinct), 1), minlength=len(distinct))
                per_row = np.bincount(links // max(len(distinct), 1), minlength=len(texts))
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([batch["doc_id"].slice(begin, len(texts)).to_pylist()], pa.list_(batch["doc_id"].type)),
                    "counts": [counts.ravel().tolist()], "digests": [digests], "per_row": [per_row.tolist()], "links": [packed((links % max(len(distinct), 1)).astype(np.uint32))],
                    "times": [packed(times.astype(np.uint32))], "pairs": [distinct.tolist()], "held": [held.tolist()]})
                begin += len(texts)

    encoded = checkpoint(docs.select("doc_id", "text").mapInArrow(
        encode, f"ids array<{kind}>, counts array<long>, digests array<string>, per_row array<long>, links binary, times binary, pairs array<long>, held array<long>")
        .withColumn("slice", F.monotonically_increasing_id()))

    asked = encoded.select("slice", F.explode(F.arrays_zip("pairs", "held")).alias("of")).select("slice", F.col("of.pairs").alias("pair"), F.col("of.held").alias("held"))
    totals = asked.groupBy("pair").agg(F.sum("held").alias("count"))
    token = F.floor(F.col("pair") / F.lit(sentencepiece.SentencePieceProcessor(model_proto=model_b).get_piece_size())).alias("a")
    highest = totals.groupBy(token).agg(F.max("count").alias("highest"))  # at most one row per token of the vocabulary
    rated = totals.withColumn("a", token).join(highest, "a").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = asked.join(rated, "pair").groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("pair", "count", "best"))).alias("answers"))  # a slice's distinct pairs

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch[name][at] for name in batch.schema.names}
                per_row = np.array(row["per_row"].as_py(), np.int64)
                size, upto = int(per_row.sum()), np.cumsum(per_row)
                links, times = unpacked(row["links"].as_py(), size, np.uint32), unpacked(row["times"].as_py(), size, np.uint32).astype(np.int64)
                found = row["answers"].values
                sums = []
                for name in ("best", "count"):
                    value = found.field(name).to_numpy(zero_copy_only=False).astype(np.int64) if size else np.zeros(0, np.int64)
                    total = np.r_[0, np.cumsum(value[links] * times)]
                    sums.append(total[upto] - total[upto - per_row])
                counts = np.array(row["counts"].as_py(), np.int64).reshape(-1, len(COLUMNS))
                yield pa.RecordBatch.from_arrays([row["ids"].values, *map(pa.array, counts.T), *map(pa.array, sums), row["digests"].values],
                                                 ["doc_id", *COLUMNS, "n_best", "count_sum", "groups_sha256"])

    return encoded.drop("pairs", "held").join(answers, "slice", "left").mapInArrow(
        finish, f"doc_id {kind}, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")


def document_token_links(spark: SparkSession, folder: str, model_a: str = "byte_bpe_50k.json", model_b: str = "piece_bpe_32k.model") -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common its links are in the whole corpus."""
    return align_tokens(read(spark, folder, "documents"), read_model(model_a), read_model(model_b))
