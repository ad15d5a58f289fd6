"""All stages of the corpus pipeline on a small table, against a plain version of each stage."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tabloop.llm.token_counts import read_model


def test_stages_from_documents_to_sequences(spark, tmp_path):
    # invented texts: words without meaning, a copy, a borrowed passage, and rows of no use
    rng = np.random.default_rng(8)
    words = ["".join(rng.choice(list("etaoinshrdlu"), rng.integers(2, 9))) for _ in range(500)]
    texts = [" ".join(rng.choice(words, 200)) for _ in range(12)]
    texts += [texts[3], f"{' '.join(rng.choice(words, 120))} {texts[5][100:400]} {' '.join(rng.choice(words, 120))}", "too short", None, "la " * 300, " ".join(rng.choice(words, 3000))]
    rows = [(i, text, "own", "xx", len(text or "")) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    seen, left = set(), {}
    for doc, text in enumerate(texts):
        if doc in (12, 14, 15, 16):  # the copy and those of no use
            continue
        raw = text.encode()
        starts = [at for at in range(len(raw) - 49) if raw[at:at + 50] in seen]
        gone = {at + i for at in starts for i in range(50)}
        left[doc] = bytes(byte for at, byte in enumerate(raw) if at not in gone).decode()
        seen |= {raw[at:at + 50] for at in range(len(raw) - 49)}
    assert len(left[13]) < len(texts[13]) - 290
    encoder = Tokenizer.from_buffer(read_model("byte_bpe_50k.json"))
    lengths, places = defaultdict(int), defaultdict(list)
    for piece in pieces:
        lengths[piece.doc_id] += piece.length
        places[piece.sequence_id].append((piece.offset, piece.length))
    assert lengths == {doc: len(encoder.encode(text, add_special_tokens=False).ids) + 1 for doc, text in left.items()}
    for found in places.values():
        ends = [0, *np.cumsum([length for _, length in sorted(found)]).tolist()]
        assert [offset for offset, _ in sorted(found)] == ends[:-1] and ends[-1] <= corpus_pipeline.SEQUENCE_TOKENS
    assert len(places) <= -(-sum(lengths.values()) // corpus_pipeline.SEQUENCE_TOKENS) + 1
