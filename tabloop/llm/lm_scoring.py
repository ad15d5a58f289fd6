"""Log probabilities of texts under a smoothed bigram model, kept as a weighted backoff automaton.

Each word is a state, and each pair of words seen in training an arc that leads from the first to the second. A state
without an arc for the next word takes its failure arc to the root, whose arcs are the single words. One traversal from
left to right carries the state along and adds up the arcs' log probabilities.

An arc's probability mixes the pair's share of its first word with the word's overall share, so that each state's
probabilities sum to 1. How much a state leaves to the root follows the growth of the vocabulary in the training
texts: of n words in a row, about n ** growth are different. No task holds the whole automaton; a group of documents
gets the part that its own words can reach.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloop.llm.corpus_keys import answers, apply_answers, group_documents, shorten, totals
from tabloop.llm.hashing import Hashes, mix
from tabloop.llm.slices import slices
from tabloop.llm.tables import read

WIDTHS = {"word": 8, "pair": 6}
END = np.uint64(0x5555_0000_AAAA_0001)  # stands for the end of a text
START = np.uint64(0x5555_0000_AAAA_0003)  # stands before its first word
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LEAST_LEFT = 0.5
GROUP_BYTES = 12 << 20  # the larger a group, the fewer words and pairs are sent more than once


def words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, one after the other, each text with END; and each text's number of tokens."""
    found, counts = [], []
    for part in slices(texts, 1 << 18):
        data = [text.encode("utf-8", "surrogatepass").lower() + b" " for text in part]
        raw = np.frombuffer(b"".join(data), np.uint8)
        space = IS_SPACE[raw]
        before = np.r_[True, space[:-1]]
        start, end = np.flatnonzero(before & ~space), np.flatnonzero(~before & space)
        ends = np.cumsum([len(x) for x in data])
        upto = np.searchsorted(start, ends)
        found.append(np.insert(Hashes(raw).spans(start, end), upto, END))
        counts.append(np.diff(upto, prepend=0) + 1)
    return (np.concatenate(found), np.concatenate(counts)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def pairs(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; START stands before a text's first."""
    return shorten(mix(contexts(tokens, counts) * np.uint64(3) + tokens), WIDTHS["pair"])


def contexts(tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    before = np.r_[START, tokens[:-1]]
    before[np.cumsum(counts) - counts] = START
    return before


def count(keys: np.ndarray, training: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and how often each occurs in training texts."""
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, np.bincount(at[training], minlength=len(distinct))


def score(docs: DataFrame, training: Column) -> DataFrame:
    """(doc_id, training, n_tokens, n_known, train_tokens, base_score, score) per row of `docs` (doc_id, text).

    `training` is the condition for a row to be learnt from. base_score is the add-one unigram model's. Null texts are
    empty and have the end alone. Without training texts every token is unknown.
    """
    groups = group_documents(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), training.alias("training")), ["doc_id", "text"],
                             group_bytes=GROUP_BYTES)

    def counted(table: pa.Table) -> tuple[np.ndarray, np.ndarray, dict]:
        tokens, counts = words(table["text"].to_pylist())
        learnt = np.repeat(table["training"].to_numpy().astype(bool), counts)
        return tokens, counts, {"word": count(tokens, learnt), "pair": count(pairs(tokens, counts), learnt), "start": int(table["training"].to_numpy().sum())}

    def keys(table: pa.Table) -> dict:
        found = counted(table)[2]
        starts = found.pop("start")
        distinct, numbers = found["word"]
        at = np.searchsorted(distinct, START)
        return found | {"word": (np.insert(distinct, at, START), np.insert(numbers, at, starts))}

    def differs(kind: str, sent: np.ndarray, total: np.ndarray, groups_with: np.ndarray) -> np.ndarray:
        return total != sent

    def traverse(table: pa.Table, received: pa.Table) -> pa.Table:
        tokens, counts, own = counted(table)
        word_totals, pair_totals = (answers(received, kind, width) for kind, width in WIDTHS.items())
        starts = int(apply_answers(word_totals[:2], np.array([START]), np.array([own["start"]]))[0])
        n_types, n_training = word_totals[2] - (starts > 0), word_totals[3] - starts

        def total(kind: str, known: tuple, asked: np.ndarray) -> np.ndarray:
            distinct, local = own[kind]
            return apply_answers(known[:2], distinct, local)[np.searchsorted(distinct, asked)]

        seen = total("word", word_totals, tokens)
        state = contexts(tokens, counts)
        first = state == START
        arrivals = np.where(first, starts, np.r_[0, seen[:-1]])
        arcs = total("pair", pair_totals, pairs(tokens, counts))
        root = (seen + 1) / (n_training + n_types + 1)
        growth = np.log(max(n_types, 2)) / np.log(max(n_training, 3))
        fail = np.where(arrivals > 0, np.maximum(LEAST_LEFT, growth * np.maximum(arrivals, 1.0) ** (growth - 1)), 1.0)
        arc = fail * root + (1 - fail) * arcs / np.maximum(arrivals, 1)
        begin = np.cumsum(counts) - counts
        summed = lambda values: np.add.reduceat(values, begin)
        return pa.table({"doc_id": table["doc_id"], "training": table["training"], "n_tokens": counts, "n_known": summed((seen > 0).astype(np.int64)),
                         "train_tokens": np.full(len(counts), n_training), "base_score": summed(np.log10(root)), "score": summed(np.log10(arc))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    received = totals(groups, keys, WIDTHS, differs)
    return groups.groupBy("group").cogroup(received.groupBy("group")).applyInArrow(
        traverse, f"doc_id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document; a seventh of them is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    found = score(read(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
