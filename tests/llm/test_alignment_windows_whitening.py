"""Token alignment, repeated word windows and whitening against brute force on rows the tests build."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tabloop.llm import repeated_windows, token_alignment, whitening
from tabloop.llm.token_counts import read_model

RNG = np.random.default_rng(5)
# invented texts: words without meaning, characters of all kinds, copies and odd rows
SIGNS = list(" \n\t\r　ab cdé漢字😀▁'sB1,. \x00\x85<|endoftext|>")
WORDS = ["".join(RNG.choice(list("etaoinsé漢"), RNG.integers(1, 6))) for _ in range(200)]


def prose(words: int) -> str:
    return " ".join(RNG.choice(WORDS, words))


@pytest.fixture(scope="module")
def models():
    return read_model("byte_bpe_50k.json"), read_model("piece_bpe_32k.model")


def aligned_slowly(texts: list[str | None], models: tuple[bytes, bytes]) -> list[tuple]:
    a, b = Tokenizer.from_buffer(models[0]), sentencepiece.SentencePieceProcessor(model_proto=models[1])
    a.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(i): i for i in plain} | {chr(256 + n): i for n, i in enumerate(sorted(set(range(256)) - set(plain)))}
    found, held = [], Counter()
    for text in texts:
        one, other = a.encode(f" {text}" if text else "", add_special_tokens=False), b.encode(text or "", num_threads=1)
        parts_a = [bytes(byte_of[c] for c in token) for token in one.tokens]
        parts_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(other, b.id_to_piece(other))]
        if not text or not b"".join(parts_a) == b"".join(parts_b) == f" {text}".encode():
            found.append((0, 0, 0, "", []))
            continue
        owner_a = [i for i, part in enumerate(parts_a) for _ in part]  # the token of each byte
        owner_b = [i for i, part in enumerate(parts_b) for _ in part]
        links = [(one.ids[i], other[j]) for i, j in sorted(set(zip(owner_a, owner_b)))]
        groups, begin = [], 0
        for end in range(1, len(owner_a) + 1):
            if end == len(owner_a) or (owner_a[end] != owner_a[end - 1] and owner_b[end] != owner_b[end - 1]):
                sides = ([str(ids[i]) for i in sorted(set(owner[begin:end]))] for ids, owner in ((one.ids, owner_a), (other, owner_b)))
                groups.append("|".join(map(",".join, sides)))
                begin = end
        found.append((len(one.ids), len(other), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest(), links))
        held.update(set(links))
    best = {}
    for (token, _), count in held.items():
        best[token] = max(best.get(token, 0), count)
    return [(n_a, n_b, n_groups, len(links), sum(held[link] == best[link[0]] for link in links), sum(held[link] for link in links), digest)
            for n_a, n_b, n_groups, digest, links in found]


def test_alignment_equals_brute_force(spark, models):
    texts = [None, "", " ", "▁", "<|endoftext|> </s>", "é漢", "x" * 3000, prose(5000), *["the same text"] * 20,
             *("".join(RNG.choice(SIGNS, RNG.integers(1, 40))) for _ in range(3000)), *(prose(int(n)) for n in RNG.integers(1, 300, 40))]
    rows = [(i, text, "own") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pair string").repartition(5)
    found = {row[0]: tuple(row)[1:] for row in token_alignment.align_tokens(docs, *models).collect()}
    assert found == dict(enumerate(aligned_slowly(texts, models)))
    assert token_alignment.align_tokens(docs.where("false"), *models).count() == 0


def without_windows_slowly(rows: list[tuple], length: int) -> list[tuple]:
    first: dict[tuple, int] = {}
    order = [(1 << 63 if doc is None else doc, (text or "").encode().split()) for doc, text in rows]
    for doc, words in order:
        for start in range(len(words) - length + 1):
            window = tuple(words[start:start + length])
            first[window] = min(first.get(window, doc), doc)
    found = []
    for (doc, words), (given, _) in zip(order, rows):
        gone = [False] * len(words)
        for start in range(len(words) - length + 1):
            if first[tuple(words[start:start + length])] < doc:
                gone[start:start + length] = [True] * length
        found.append((given, len(words), sum(gone), b" ".join(word for word, out in zip(words, gone) if not out).decode()))
    return found


@pytest.mark.parametrize("length", [3, 10, 50])
def test_repeated_windows_equal_brute_force(spark, length):
    passages = [prose(length - 1), prose(length), prose(length + 1), prose(3 * length), "la " * 2 * length]
    texts = [None, "", "\n", *passages, passages[3], prose(4000), *(
        f"{prose(int(RNG.integers(0, 40)))}\t{passages[RNG.integers(5)]}\n {prose(int(RNG.integers(0, 40)))} {passages[RNG.integers(5)]}" for _ in range(60))]
    rows = [(i, text) for i, text in enumerate(texts)] + [(None, passages[3]), (None, texts[-1]), (7, texts[-2]), (7, texts[-2]), (500, texts[-1]), (501, texts[-1])]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, id int").repartition(4)
    found = [tuple(row) for row in repeated_windows.remove_windows(docs, length).collect()]
    assert Counter(found) == Counter(without_windows_slowly(rows, length))
    assert repeated_windows.remove_windows(docs.where("false"), length).count() == 0


def test_covers_hold_every_distance():
    for period, cover in repeated_windows.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("copies_count", [True, False])
def test_whitening_equals_numpy(spark, copies_count):
    vectors = RNG.normal(size=(300, 12)) @ RNG.normal(size=(12, 12))
    vectors = np.r_[vectors, vectors[:40], np.repeat(vectors[:1], 200, axis=0)].round(4)
    rows = [(i, vector.tolist()) for i, vector in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [None] * 12), (1003, [float("nan")] * 12), (1004, [float("inf")] * 12), (1005, [1.0] * 3)]
    frame = spark.createDataFrame([(*row, 0.0) for row in rows + odd], "vec_id long, embedding array<double>, x double").repartition(4)
    found = whitening.whiten(frame, 5, copies_count).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(vectors * 1024).astype(np.int64) + 100_000
    fit = x if copies_count else np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    covariance = np.cov(fit.T, bias=True)
    variance, directions = (part[..., ::-1][..., :5] for part in np.linalg.eigh(covariance))
    expected = (x - total / n) @ directions / np.sqrt(variance)
    whitened = found["whitened"].to_numpy().reshape(-1, 5)
    assert found["vec_id"].tolist() == np.repeat(np.arange(len(x)), 5).tolist()
    assert np.allclose(whitened * np.sign(whitened[0] * expected[0]), expected)
    assert [int(v) for v in found["deviation"][::5]] == [int(v) for v in ((n * x - total) ** 2).sum(axis=1)]
    assert np.allclose(found["explained"][:5], variance / np.trace(covariance)) and set(found["n"]) == {n}
    assert found["identity_error"].max() < 1e-9
    assert whitening.whiten(frame.where("false")).count() == 0


def test_whitening_of_large_and_constant_components(spark):
    frame = spark.createDataFrame([(i, [v, 7.0]) for i, v in enumerate([1e300, 1e300, -1e300, 0.0])], "vec_id long, embedding array<double>")
    found = whitening.whiten(frame).toPandas().sort_values(["vec_id", "component"])
    assert len(found) == 8 and found.loc[found["component"] == 2, "whitened"].isna().all()
    assert found["deviation"].isna().tolist() == [True] * 6 + [False] * 2  # beyond 38 digits
    assert found["identity_error"].max() < 1e-6
