"""Operators over training text against brute force, public libraries and exact round trips."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabloop.llm import (bit_sliced_search, components, extraction, lm_scoring, packing, passages, piece_encoding, quality,
                         simhash, suffix_array, token_counts, url_filter)

# invented texts: words without meaning, with copies, near copies and odd rows
RNG = np.random.default_rng(3)
VOCABULARY = ["".join(RNG.choice(list("etaoinshrdlé"), RNG.integers(2, 8))) for _ in range(400)]


def prose(words: int) -> str:
    return " ".join(RNG.choice(VOCABULARY, words))


SHARED = prose(20)
BASE = prose(300)
TEXTS = [BASE, BASE, BASE.replace(" e", " x", 1), f"{prose(60)} {SHARED} {prose(60)}", f"{prose(90)}\n{SHARED}", SHARED, "", None, " \n\t ", "a", "漢字 é\n漢字",
         "la " * 400, prose(3000), "<|endoftext|> <s> </s> ▁x  y", *(prose(int(n)) for n in RNG.integers(1, 200, 30))]
ROWS = [(i if i != 20 else None, text) for i, text in enumerate(TEXTS)] + [(3, TEXTS[3]), (3, TEXTS[4]), (99, BASE)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "own") for i, t in ROWS], "doc_id long, text string, code string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def order(row):
    return tuple((x is None, 0 if x is None else x) for x in row)


def test_fingerprints_and_groups(docs, empty):
    def slow(text):
        words = (text or "").encode().lower().split()
        if not words:
            return 0
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    codes = [slow(text) for _, text in ROWS]
    group = list(range(len(codes)))
    for _ in codes:
        group = [min(group[j] for j in range(len(codes)) if (codes[i] ^ codes[j]).bit_count() <= 3) for i in range(len(codes))]
    want = [(i, code, min((j for j, g in zip((r[0] for r in ROWS), group) if g == own and j is not None), default=None))
            for (i, _), code, own in zip(ROWS, codes, group)]
    got = [(r.doc_id, r.code % 2 ** 64, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=order) == sorted(want, key=order)
    assert simhash.near_duplicates(empty).count() == 0
    kept = simhash.keep_one(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(group))


def test_index_finds_all_links_in_dense_groups():
    codes = np.unique(np.uint64(77) ^ (np.uint64(1) << RNG.integers(0, 64, 800).astype(np.uint64)) ^ (np.uint64(1) << RNG.integers(0, 9, 800).astype(np.uint64)))
    codes = codes[np.argsort(simhash.gray_rank(codes))]
    for most in (0, 1, 3):
        slow = simhash.forest(len(codes), iter([np.nonzero(np.bitwise_count(codes[:, None] ^ codes) <= most)]))
        assert (simhash.forest(len(codes), simhash.close_pairs(codes, np.zeros(len(codes), int), most)) == slow).all()


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components.components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_quality_measures_and_verdicts(docs, empty):
    for _, text in ROWS:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert quality.measure(text)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))
    good = quality.keep_good(docs)
    assert good.columns == docs.columns
    texts = {r.text for r in good.collect()}
    assert BASE in texts and not texts & {"", None, "a", "la " * 400}
    assert quality.keep_good(empty).count() == 0


def test_label_model_finds_the_good_class_without_labels():
    truth = RNG.random(4000) < 0.8
    votes = np.stack([np.where(RNG.random(4000) < 0.3, 0, np.where((RNG.random(4000) < right) == truth, 1, -1)) for right in (0.9, 0.85, 0.8, 0.75, 0.7)], 1)
    model = quality.fit({tuple(map(int, k)): int(n) for k, n in Counter(map(tuple, votes)).items()})
    odds = model.prior + sum(np.vectorize(model.weights[j].get)(votes[:, j]) for j in range(5))
    assert ((odds > 0) == truth).mean() > 0.9


def test_pieces_match_the_library(docs):
    model = token_counts.read_model("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [t or "" for t in TEXTS] + ["x" * 3000, "漢字かな" * 300, "abab" * 200, "  two  spaces \n\n end  ", "▁▁"]
    ids = list(piece_encoding.encoder(model).encode(texts))
    assert [x.tolist() for x in ids] == [[1, *library.encode(t), 2] for t in texts]
    assert [piece_encoding.encoder(model).decode(x) for x in ids] == [library.decode(x.tolist()) for x in ids]
    assert token_counts.counter(model).count(texts) == [len(library.encode(t)) for t in texts]
    counted = docs.select("text", token_counts.count_tokens(F.col("text"), model).alias("n"), piece_encoding.digests(F.col("text"), model).alias("d")).collect()
    assert all(r.n == len(library.encode(r.text or "")) == r.d.n_tokens - 2 for r in counted)


def test_packing_keeps_every_token(docs, empty):
    model = token_counts.read_model("byte_bpe_50k.json")
    library, capacity = Tokenizer.from_buffer(model), 256
    rows = packing.pack(packing.tokenise(docs, model, capacity), capacity, share=10).toPandas()
    want = []
    for i, text in ROWS:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        want += [(i, n, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes())) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    got = [(None if r[0] != r[0] else int(r[0]), *map(int, r[1:])) for r in rows[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False)]
    assert sorted(got, key=order) == sorted(want, key=order)
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= capacity
    assert rows["sequence_id"].nunique() <= 1.1 * rows["length"].sum() / capacity + 1
    assert packing.pack(packing.tokenise(empty, model, capacity), capacity).count() == 0


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_array(letters):
    for size in (1, 2, 9, 300):
        text = RNG.integers(97, 97 + letters, size).astype(np.uint8)
        found = suffix_array.suffix_array(text, size)
        assert found.tolist() == sorted(range(size), key=lambda i: text.tobytes()[i:])


def without_passages(rows, length):
    first = {}
    for i, text in rows:
        raw = (text or "").encode()
        for s in range(len(raw) - length + 1):
            first[raw[s:s + length]] = min(first.get(raw[s:s + length], math.inf), math.inf if i is None else i)
    for i, text in rows:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for s in range(len(raw) - length + 1):
            gone[s:s + length] |= first[raw[s:s + length]] < (math.inf if i is None else i)
        yield i, text, int(gone.sum()), np.frombuffer(raw, np.uint8)[~gone].tobytes()


@pytest.mark.parametrize("frequent", [1000, 1])
def test_passages_match_brute_force(docs, empty, frequent, monkeypatch):
    monkeypatch.setattr(passages, "FREQUENT", frequent)
    rows = [(i, t) for i, t in ROWS if i is not None]
    received = passages.ANSWERED.empty_table()
    table = passages.pa.table({"group": passages.pa.array([0] * len(rows), "int32"), "id": [i for i, _ in rows],
                               "key": [hashlib.sha256((t or "").encode()).hexdigest() for _, t in rows], "text": [t or "" for _, t in rows]})
    sent = passages.send(table, received, 50, 4)
    answers = [passages.judge(sent.slice(i, 1), 50) for i in range(sent.num_rows)]
    alone = {key: (n, rest) for key, _, n, _, rest in passages.cut(table, passages.pa.concat_tables([received, *answers]), 50, bytes)}
    lowest = {t or "": min(i for i, u in rows if (u or "") == (t or "")) for _, t in rows}
    for i, text, n, rest in without_passages(rows, 50):
        if i == lowest[text or ""]:
            assert alone[hashlib.sha256((text or "").encode()).hexdigest()] == (n, rest)
    left = Counter((r.doc_id, r.text) for r in passages.remove_passages(docs).collect())
    assert left == Counter((i, rest.decode("utf-8", "ignore") if n else text) for i, text, n, rest in without_passages(ROWS, 50) if rest or not n)
    assert passages.remove_passages(empty).count() == 0


def test_bit_slices_find_the_exact_best(spark):
    vectors = RNG.normal(0, 0.3, (500, 12))
    vectors[40:60] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(600, None), (700, [float("nan")] * 12), (None, vectors[0].tolist()), (0, vectors[1].tolist())]
    found = bit_sliced_search.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0, k=10).collect()
    usable = [(math.inf if i is None else i, np.floor(1024 * np.array(v)).astype(int)) for i, v in rows if i not in (600, 700)]
    want = []
    for place, (i, q) in enumerate(usable):
        if i < math.inf and i % 100 == 0:
            best = sorted((-int(q @ v), j) for other, (j, v) in enumerate(usable) if other != place)[:10]
            want += [(i, n + 1, None if j == math.inf else j, -s) for n, (s, j) in enumerate(best)]
    assert sorted(map(tuple, found), key=order) == sorted(want, key=order)


def test_url_rules_and_trees(spark):
    urls = ["https://A.example.com/en/1", "http://www.example.com/en/x?y=1", "https://x.net/es/", "ftp://net/fr/#a", "http://shop.com", "no url", None, "http://b.org/q?a=1&b=2", "https://c.com/"]
    got = {r.page_id: r for r in url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")).collect()}
    assert [got[i].rule for i in range(9)] == ["example.com/en/", "www.example.com/en/", "net/es/", "net/fr/", None, None, None, None, "com/"]
    assert [got[i].verdict for i in (0, 1, 2, 3, 8)] == ["block", "allow", "block", "block", "allow"]
    assert (got[0].host, got[0].path, got[4].path, got[5].host, got[6].host) == ("a.example.com", "/en/1", "", "", "")
    assert {r.verdict for r in got.values()} == {"allow", "block"}
    # invented urls of two kinds: the trees must tell unseen ones apart
    kinds = [(i, f"http://s{i}.{'example.com/en/' if i % 2 else 'com/'}{'9' * 12 + '?a=1&b=2&c=3' if i % 2 else 'story'}") for i in range(400)]
    unseen = [(1000 + i, f"http://t{i}.org/{'9' * 12 + '?a=1&b=2&c=3' if i % 2 else 'story'}") for i in range(100)]
    judged = url_filter.judge(spark.createDataFrame(kinds + unseen, "page_id int, url string")).where("page_id >= 1000").collect()
    assert sum((r.verdict == "block") == bool(r.page_id % 2) for r in judged) >= 90


@pytest.mark.parametrize("broadcast_rows", [0, 100_000])
def test_domains_have_their_own_block_rate(spark, broadcast_rows, monkeypatch):
    monkeypatch.setattr(url_filter, "BROADCAST_ROWS", broadcast_rows)
    # invented urls: only the domain tells whether the one without a rule is blocked
    rules = [url_filter.Rule("block", "com", "/b"), url_filter.Rule("allow", "com", "/a")]
    urls = [(i, f"http://d{i // 2}.com/{'x' if i % 2 else 'ab'[i // 2 % 2]}") for i in range(20_000, 60_000)]
    judged = url_filter.judge(spark.createDataFrame(urls, "page_id int, url string"), rules).where("page_id % 2 = 1")
    assert judged.where("(verdict = 'block') != (floor(page_id / 2) % 2 = 1)").count() == 0


def test_letters_tell_urls_of_new_domains_apart(spark):
    # invented urls, one per domain: long numbers are mostly blocked
    rules = [url_filter.Rule("block", "com", "/b"), url_filter.Rule("allow", "com", "/a")]
    looks = RNG.random(6000) < 0.5
    labels = np.where(RNG.random(6000) < 0.95, looks, ~looks)
    known = [(i, f"http://d{i}.com/{'ab'[int(bad)]}{'/7311905' * 3 if look else '/long/story'}") for i, (look, bad) in enumerate(zip(looks, labels))]
    new = [(10_000 + i, f"http://n{i}.org/x{'/7311905' * 3 if i % 2 else '/long/story'}") for i in range(1000)]
    judged = url_filter.judge(spark.createDataFrame(known + new, "page_id int, url string"), rules).where("page_id >= 10000").collect()
    assert sum((row.verdict == "block") == bool(row.page_id % 2) for row in judged) >= 900


def test_search_takes_large_components(spark):
    vectors = [[1e7, 1.0], [1.0, 0.5], [-2.0, 1.0], [0.25, 3.0]]
    found = bit_sliced_search.search(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>"), F.lit(True), k=3).collect()
    whole = np.floor(np.array(vectors) * 1024).astype(np.int64)
    for i in range(4):
        scores = sorted((-int(whole[i] @ whole[j]), j) for j in range(4) if j != i)
        assert [(row.vec_id, row.score) for row in sorted(found, key=lambda row: row["rank"]) if row.query_id == i] == [(j, -score) for score, j in scores]


def test_few_documents_get_the_verdicts_of_many(spark):
    # invented texts: every twelfth is full of symbols, some have repeated lines or few words
    texts = [prose(120) if i % 12 else " ".join(word + "#*$"[i % 3] for word in prose(120).split()) for i in range(4000)]
    texts = [f"{text}\n{text[:80]}\n{text[:80]}" if i % 50 == 7 else text for i, text in enumerate(texts)]
    measured = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", quality.measures(F.col("text")).alias("quality")).cache()
    every = {row.doc_id: row.quality.kept for row in quality.judge(measured).collect()}
    few = {row.doc_id: row.quality.kept for row in quality.judge(measured.where("doc_id < 400")).collect()}
    assert few == {i: every[i] for i in few} and not any(every[i] for i in range(0, 4000, 12)) and sum(every.values()) > 3600


def test_scores_of_the_language_model(docs, empty):
    training = F.coalesce(F.col("doc_id") % 3 != 0, F.lit(True))
    learnt = Counter(w for i, t in ROWS if i is None or i % 3 for w in [*(t or "").encode().lower().split(), None])
    total, types = sum(learnt.values()), len(learnt)
    got = lm_scoring.score(docs, training).collect()
    want = [(i, len(w), sum(learnt[x] > 0 for x in w), round(sum(math.log10((learnt[x] + 1) / (total + types + 1)) for x in w), 6))
            for i, t in ROWS for w in [[*(t or "").encode().lower().split(), None]]]
    assert sorted(((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got), key=order) == sorted(want, key=order)
    assert {r.train_tokens for r in got} == {total} and all(r.score < 0 for r in got)
    held_out = [r for r in got if not r.training]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert lm_scoring.score(empty, training).count() == 0


def test_main_text(spark):
    # invented pages of one site: a menu without a telling name, the same on each page, and an article that differs
    page = "<html><body><div><span>Start</span> <span>Contact us</span></div><section><h1>{0}</h1><p>One &amp; {0}<p>two<br>lines <b>b</b>c</section><div class='comments'><p>me too</div><script>if(a<b)'</p>'</script></body></html>"
    rows = [(i, f"http://site.example/{i}", page.format(f"Title {i}")) for i in range(12)] + [(50, None, None), (51, "x", "<p>only<!-- no --> this"), (52, "http://site.example/a", "")]
    got = {r.page_id: r.text for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {i} One & Title {i} two lines bc" for i in range(12)} | {50: "", 51: "only this", 52: ""}
    assert extraction.Page("<nav>a<ul><li>b</nav><main><header>T</header><article class=comment>c</article><p>x</main><footer>f").article() == "x"


def texts_of(spark, pages):
    rows = [(i, f"http://{site}.example/{i}", html) for i, (site, html) in enumerate(pages)]
    return [r.text for r in extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_copied_pages_keep_their_articles(spark):
    # invented pages: one article many times among few others, one alone on its site, and short articles below a long menu
    page = "<html><body><section><p>{}</p></section></body></html>"
    menu = "<html><body><div><ul>" + "".join(f"<li>Part {i}" for i in range(40)) + "</ul><p>{0}</p></div><h6>{0}</h6></body></html>"
    pages = ([("many", page.format("copied"))] * 34 + [("many", page.format(f"own {i}")) for i in range(6)] + [("one", page.format("alone"))] * 9
             + [("menu", menu.format(f"short {i}")) for i in range(9)])
    assert texts_of(spark, pages) == ["copied"] * 34 + [f"own {i}" for i in range(6)] + ["alone"] * 9 + [f"short {i} short {i}" for i in range(9)]
    # all texts of the first page are on the others too
    shared = [("shared", f"<body><p>same</p>{f'<h2>{i}</h2>' if i else ''}</body>") for i in range(12)]
    assert texts_of(spark, shared) == ["same", *map(str, range(1, 12))]


@pytest.mark.parametrize("html, text", [
    ("<p class=notice>Hi<p>Article</p><p>goes on</p>", "Article goes on"),
    ("<ul><li class=ad>Buy<li>First<li>second</ul><p>end", "First second end"),
    ("<div><p class=notice>Hi</div><p>Article", "Article"),
    ("<p>one <span class=ad>x<span>y</span>z</span>two<p>a<span class=ad>x<p>b", "one two a b"),
    ("<p>one <button>x</button>two <svg><g><path/></g></svg>three", "one two three"),
    ("<div class=ad><div>x</div>y</div>text", "text"),
])
def test_asides_end_where_html_ends_them(html, text):
    assert extraction.Page(html).article() == text


@pytest.mark.parametrize("html, text", [
    ("<div class='content has-sidebar'><p>A</div>", "A"),
    ("<div id=page-with-menu><div class=elementor-widget-container><p>A</div></div>", "A"),
    ("<div class='content widget'><h1>T</h1><article>A</article></div>", "A"),
    ("<main><div class='menu'><h1>T</h1><article>A</article></div></main>", "T A"),
    ("<form id=all><div hidden><main>A</main></div></form>", "A"),
    ("<nav>n<main>A</main></nav>", "A"),
    ("<nav>n<article>A</article>", "A"),
    ("<article>A<div class=related><article>B</article></div></article><aside><article>C</article></aside>", "A"),
    ("<article>A</article><div class='comments'><article>c</article></div>", "A"),
    ("<div class='box sidebar'>s</div><p>A", "A"),
])
def test_layout_names_take_no_article(html, text):
    assert extraction.Page(html).article() == text


def test_small_sites_lose_their_menus(spark):
    # invented pages of sites with 2 to 7 pages, with a menu and a side column that only repetition gives away
    page = "<html><body><div>Start Contact</div><section><h1>Title {0}</h1><p>Story {0}</p></section><table><tr><td>Side<td>column</table></body></html>"
    pages = [(f"site{size}", page.format(f"{size} {i}")) for size in range(1, 8) for i in range(size)]
    got = texts_of(spark, pages)
    assert got[0] == "Start Contact Title 1 0 Story 1 0 Side column"
    assert got[1:] == [f"Title {size} {i} Story {size} {i}" for size in range(2, 8) for i in range(size)]
