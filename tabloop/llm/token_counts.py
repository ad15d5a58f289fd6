"""Token counts of whole texts without encoding every word.

A text is cut into pre-tokens: Latin words, runs of other characters, each with the spaces before it, and line breaks.
No piece of the vocabulary reaches over such a cut, which is checked first, so a text's tokens are those of its
pre-tokens. Before any text is read, every piece is encoded alone; those that stay one token are counted by a
dictionary look-up. Only other pre-tokens are merged by the tokenizer, once each while they stay in the look-up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tabloop.llm.slices import slices
from tabloop.llm.tables import read

SPACE = "\u2581"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
PRE_TOKEN = re.compile(f"\\n| *[{LATIN}]+| *[^{LATIN} \\n]+| +")
REMEMBERED = 1 << 20


def pre_tokens(text: str) -> list[str]:
    """The parts of a text between which the tokenizer never merges; the space that it puts in front is included."""
    return PRE_TOKEN.findall(" " + text.replace(SPACE, " ")) if text else []


def never_merged_over(pieces: list[str]) -> bool:
    """Whether every piece lies within one pre-token, so that no merge reaches over a cut."""
    return all(len(PRE_TOKEN.findall(piece.replace(SPACE, " "))) == 1 for piece in pieces)


class TokenCounter:
    """Tokens by pre-token. It starts with the pieces proven to stand alone and learns others up to a bound."""

    def __init__(self, model: bytes):
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(self.tokenizer.get_piece_size()) if not (self.tokenizer.is_control(i) or self.tokenizer.is_unknown(i) or self.tokenizer.is_byte(i))]
        pieces = self.tokenizer.id_to_piece(ids)
        if not never_merged_over(pieces):
            raise ValueError("this vocabulary merges over the cuts between pre-tokens")
        pieces = [piece.replace(SPACE, " ") for piece in pieces]
        self.alone = {piece: 1 for piece, count in zip(pieces, self.merge(pieces)) if count == 1}
        self.known = dict(self.alone)

    def merge(self, parts: list[str]) -> list[int]:
        # after a line break nothing is put in front; its two tokens, the leading space and the break, don't count
        return [len(ids) - 2 for ids in self.tokenizer.encode(["\n" + part for part in parts], num_threads=1)]

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > len(self.alone) + REMEMBERED:
            self.known = dict(self.alone)
        parts = [pre_tokens(text) for text in texts]
        new = list(set().union(*parts) - self.known.keys())
        self.known.update(zip(new, self.merge(new)))
        return [sum(map(self.known.__getitem__, part)) for part in parts]


@lru_cache(maxsize=2)
def counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def count_tokens(text: Column, model: bytes) -> Column:
    """Tokens of each text under a sentencepiece model, without begin and end; null and empty texts have none."""
    @F.pandas_udf(LongType())
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = counter(model)
        for texts in batches:
            yield pd.Series([count for part in slices(texts) for count in known.count(part)], dtype="int64")

    return of(text)


def read_model(name: str, folder: str | None = None) -> bytes:
    """A tokenizer file's content, to be sent along with the tasks; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def document_token_counts(spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model", limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a context of `limit` tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = read(spark, folder, "documents").select(
        "doc_id", F.octet_length(text).cast("long").alias("n_bytes"), count_tokens(text, read_model(model)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
