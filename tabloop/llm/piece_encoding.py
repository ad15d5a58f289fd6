"""Encoding and decoding with a sentencepiece BPE vocabulary by vectorised merge rounds.

The words of many texts lie in one flat array of symbols. Every round looks up the rank of each pair of neighbours,
finds the best pair of each word, merges it in all words at once and closes the gaps, until no pair is left. Words
seen before are taken from a bounded look-up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tabloop.llm.slices import slices
from tabloop.llm.tables import read
from tabloop.llm.token_counts import REMEMBERED, SPACE, never_merged_over, pre_tokens, read_model

NO_PAIR = np.iinfo(np.int64).max


class PieceEncoder:
    def __init__(self, model: bytes):
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = tokenizer.get_piece_size()
        self.begin, self.end = tokenizer.bos_id(), tokenizer.eos_id()
        pieces = tokenizer.id_to_piece(list(range(size)))
        special = [tokenizer.is_control(i) or tokenizer.is_unknown(i) for i in range(size)]
        is_byte = [tokenizer.is_byte(i) for i in range(size)]
        self.byte_ids = np.zeros(256, np.uint32)
        self.spelled = [b"" if special[i] else bytes([int(piece[3:5], 16)]) if is_byte[i] else piece.replace(SPACE, " ").encode()
                        for i, piece in enumerate(pieces)]
        for i in np.flatnonzero(is_byte):
            self.byte_ids[self.spelled[i][0]] = i
        normal = {piece.replace(SPACE, " "): i for i, piece in enumerate(pieces) if not special[i] and not is_byte[i]}
        if not never_merged_over(list(normal)):
            raise ValueError("this vocabulary merges over the cuts between pre-tokens")
        # characters that only occur inside longer pieces are symbols too, with numbers behind the vocabulary
        symbols = dict(normal)
        for character in sorted({c for piece in normal for c in piece} - normal.keys()):
            symbols[character] = size + len(symbols) - len(normal)
        self.size, self.width = size, size + len(symbols) - len(normal) + 1
        self.characters = np.full(0x110000, self.width - 1, np.int32)
        for symbol, number in symbols.items():
            if len(symbol) == 1:
                self.characters[ord(symbol)] = number
        scores = np.array(tokenizer.get_score(list(range(size))))
        rank = np.empty(size, np.int64)
        rank[np.lexsort((np.arange(size), -scores))] = np.arange(size)
        if len(np.unique(scores[list(normal.values())])) < len(normal):
            _, same = np.unique(-scores, return_inverse=True)
            rank = same.astype(np.int64)
        pairs = sorted((symbols[piece[:i]] * self.width + symbols[piece[i:]], rank[number], number)
                       for piece, number in normal.items() for i in range(1, len(piece)) if piece[:i] in symbols and piece[i:] in symbols)
        self.pairs, self.ranks, self.merged = (np.array(column, np.int64) for column in zip(*pairs))
        # all pairs of one rank may merge at once unless the new piece has a better-ranked pair with a neighbour
        left, right = np.divmod(self.pairs, self.width)
        earliest = np.full(self.width, NO_PAIR)
        np.minimum.at(earliest, left, self.ranks)
        np.minimum.at(earliest, right, self.ranks)
        self.at_once = earliest[self.merged] > self.ranks
        self.known: dict[str, bytes] = {}

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the list of pairs and rank of each pair."""
        key = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return at, np.where(self.pairs[at] == key, self.ranks[at], NO_PAIR)

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge rounds over all words; `word` numbers each symbol's word in ascending order."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        at, rank = self.look_up(symbols[:-1], symbols[1:])
        rank[word[:-1] != word[1:]] = NO_PAIR
        while len(symbols):
            at, rank = np.append(at[:len(symbols) - 1], 0), np.append(rank[:len(symbols) - 1], NO_PAIR)
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            sizes = np.diff(np.r_[starts, len(word)])
            best = np.minimum.reduceat(rank, starts)
            if (best == NO_PAIR).sum() * 4 > len(best) or (best == NO_PAIR).all():
                over = np.repeat(best == NO_PAIR, sizes)
                done.append((symbols[over], word[over]))
                symbols, word, at, rank = symbols[~over], word[~over], at[~over], rank[~over]
                continue
            hit = np.flatnonzero((rank == np.repeat(best, sizes)) & (rank < NO_PAIR))
            first = np.r_[True, word[hit[1:]] != word[hit[:-1]]]
            hit = hit[first | self.at_once[at[hit]]]
            # of pairs that overlap, every second one from the left
            chain = np.r_[True, np.diff(hit) > 1]
            place = np.arange(len(hit))
            hit = hit[(place - np.maximum.accumulate(np.where(chain, place, 0))) % 2 == 0]
            symbols[hit] = self.merged[at[hit]]
            stay = np.ones(len(symbols), bool)
            stay[hit + 1] = False
            touched = np.zeros(len(symbols), bool)
            touched[hit] = True
            touched[np.maximum(hit - 1, 0)] = True
            touched[np.maximum(hit - 2, 0)] = True  # the symbol before may just have been merged away
            symbols, word, at, rank, touched = symbols[stay], word[stay], at[stay], rank[stay], np.flatnonzero(touched[stay])
            touched = touched[touched < len(symbols) - 1]
            at[touched], rank[touched] = self.look_up(symbols[touched], symbols[touched + 1])
            rank[touched[word[touched] != word[touched + 1]]] = NO_PAIR
        if not done:
            return symbols, word
        symbols, word = (np.concatenate(column) for column in zip(*done))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def learn(self, words: list[str]) -> None:
        """Encodes new words, all in the same rounds."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        points = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        number = np.repeat(np.arange(len(words)), lengths)
        symbols, word = self.merge(self.characters[points], number)
        tokens = symbols.astype("<u4")
        ends = np.cumsum(np.bincount(word, minlength=len(words)))
        odd = set(np.unique(word[symbols >= self.size]).tolist())
        raw, begin = tokens.tobytes(), 0
        for i, (text, end) in enumerate(zip(words, ends.tolist())):
            self.known[text] = raw[4 * begin:4 * end] if i not in odd else self.spell_out(text, symbols[begin:end])
            begin = end

    def spell_out(self, text: str, symbols: np.ndarray) -> bytes:
        """Ids of a word in which characters outside the vocabulary stand as their UTF-8 bytes."""
        parts, place = [], 0
        for symbol in symbols.tolist():
            if symbol < self.size:
                parts.append(np.uint32(symbol).tobytes())
                place += len(self.spelled[symbol].decode())
            else:
                parts.append(self.byte_ids[np.frombuffer(text[place].encode("utf-8", "surrogatepass"), np.uint8)].tobytes())
                place += 1
        return b"".join(parts)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text with begin and end."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        parts = [pre_tokens(text) for text in texts]
        new = list(set().union(*parts) - self.known.keys())
        if new:
            self.learn(new)
        begin, end = np.uint32(self.begin).tobytes(), np.uint32(self.end).tobytes()
        for words in parts:
            yield np.frombuffer(begin + b"".join(map(self.known.__getitem__, words)) + end, "<u4")

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; begin and end have none, and the space put in front of the text goes."""
        spelled = b"".join(map(self.spelled.__getitem__, ids.tolist()))
        return spelled.removeprefix(b" ").decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


DIGESTS = StructType([StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()), StructField("decoded_sha256", StringType())])


def digests(text: Column, model: bytes) -> Column:
    """Per text its number of ids, and digests of the ids and of the text that they decode to."""
    @F.pandas_udf(DIGESTS)
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = encoder(model)
        for texts in batches:
            yield pd.DataFrame([(len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(known.decode(ids).encode()).hexdigest())
                                for part in slices(texts) for ids in known.encode(part)], columns=DIGESTS.names)

    return of(text)


def document_piece_round_trip(spark: SparkSession, folder: str, model: str = "piece_bpe_32k.model") -> DataFrame:
    """Ids of every document and the text that they decode to, as digests; null texts count as empty."""
    coded = read(spark, folder, "documents").select("doc_id", digests(F.col("text"), read_model(model)).alias("coded"))
    return coded.select("doc_id", "coded.*")
