"""Main text of web pages by site style trees.

Pages of one host share a template. Their DOMs are merged into one tree per host, whose nodes are paths of block
elements. A node matters if what it holds differs from page to page: its presentation by the entropy of the child
sequences seen there, its content by how few pages share each text below it. Branches of low importance are template
and go from every page, as do elements that say themselves that they aren't article text (navigation, forms, scripts,
advertising, reader comments and the like).

The merged trees are counts per host, path and value, summed within tasks first, so a host may have any share of pages.
Pages of a host with the same content count once, or an article with many copies would look like template.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tabloop.llm.tables import checkpoint, read

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*')*+|[^>]*)>""", re.S)
ARTICLE = re.compile("/(?:article|main)(?:/|$)")
ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q",
          "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
NEVER = {"head", "nav", "footer", "aside", "form", "button", "select", "template", "dialog", "menu", "svg", "object", "audio", "video", "canvas"} | RAW
# an open element on the left ends where one on the right begins
CLOSED_BY = {"p": None, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
HOLDS_ITEMS = {"ul", "ol", "dl", "table"}
HOLDS_BLOCKS = {"article", "section", "div", "main", "body", "header"} | NEVER
IN_LINES = {"button", "select", "template", "svg", "object", "audio", "video", "canvas"}  # may stand inside a paragraph
# classes, ids and roles that name parts beside the article; longer names such as has-sidebar say too little
ASIDE = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "complementary",
         "contentinfo", "cookie", "cookies", "consent", "footer", "masthead", "menu", "modal", "nav", "navbar", "navigation",
         "newsletter", "notice", "notification", "popup", "promo", "related", "share", "sharing", "sidebar", "social", "sponsored", "subscribe",
         "widget"}
COMMENTS = {"comment", "comments", "disqus"}
UNSEEN_TEXTS = 0.5  # each node counts as if it held so many more texts, of one page alone; matters where few were seen
LEAST_IMPORTANCE = 0.2
PRESENTATION_SHARE = 0.1
BROADCAST_ROWS = 100_000


def told_aside(tag: str, attributes: str, in_article: bool) -> str:
    """Whether an element says that it isn't part of an article: "" if not, "comments" for those of readers, "aside" for
    what may hold other articles, and "unclear" for what is no aside if it holds an article."""
    if tag in NEVER and tag != "form":
        return "aside"
    unclear = "aside" if in_article else "unclear"
    if tag == "form" or tag == "header" and not in_article:
        return unclear
    if not attributes or attributes.isspace():
        return ""
    found = {name.lower(): value.strip("\"'").lower() for name, value in ATTRIBUTE.findall(attributes)}
    names = {name for kind in ("class", "id", "role") for name in found.get(kind, "").split()}
    whole = tag in ("html", "body", "main")
    if not whole and not names.isdisjoint(COMMENTS):
        return "comments"
    hidden = "hidden" in found or found.get("aria-hidden") == "true" or "display:none" in found.get("style", "").replace(" ", "")
    return unclear if hidden or not whole and tag != "article" and not names.isdisjoint(ASIDE) else ""


@dataclass(slots=True)
class Aside:
    """What a page had when an aside began, to go back to at its end."""

    kind: str
    blocks: int
    styles: int
    siblings: int
    text: list[str]


class Page:
    """Blocks of text with their paths, and the child sequence of each element; asides are left out."""

    def __init__(self, html: str):
        self.blocks: list[tuple[str, str]] = []
        self.styles: list[tuple[str, str]] = []
        self.open: list[tuple[str, str, list[str], Aside | None]] = [("", "", [], None)]
        self.text: list[str] = []
        self.spare: list[tuple[str, str]] = []  # articles inside asides
        place = 0
        while found := TAG.search(html, place):
            closing, name, attributes = found.groups()
            if found.start() > place:
                self.text.append(html[place:found.start()])
            place = found.end()
            if not name:
                continue
            name = name.lower()
            if not closing and name in RAW and not attributes.endswith("/"):
                end = re.compile(f"</{name}[^>]*>", re.I).search(html, place)
                place = end.end() if end else len(html)
            elif name in VOID:
                self.text.append(" ")
            elif closing:
                self.close(name)
            else:
                self.begin(name, attributes)
        self.text.append(html[place:])
        while len(self.open) > 1:
            self.close(self.open[-1][0])
        self.end_block()
        self.blocks = self.blocks or self.spare

    def end_block(self) -> None:
        if self.text:
            text = " ".join(unescape("".join(self.text)).split())
            if text:
                self.blocks.append((self.open[-1][1], text))
            self.text = []

    def begin(self, name: str, attributes: str) -> None:
        aside = told_aside(name, attributes, any(tag == "article" for tag, *_ in self.open))
        if name not in INLINE:
            self.end_block()
            if name not in IN_LINES:
                self.end_before(name)
        elif not aside and all(tag != name for tag, *_ in self.open):
            return  # inline elements are open only as asides, and inside those of the same name
        if aside and attributes.endswith("/"):
            return
        if name in ("article", "main") and not aside:
            self.keep_around(name)
        _, path, children, _ = self.open[-1]
        before = Aside(aside, len(self.blocks), len(self.styles), len(children), self.text) if aside else None
        if aside:
            self.text = []
        if not children or children[-1] != name:  # a row of like children is one style whatever its length
            children.append(name)
        self.open.append((name, f"{path}/{name}", [], before))

    def keep_around(self, name: str) -> None:
        """What holds an article is no aside unless that is certain; what holds the main part never is."""
        for depth, (tag, path, children, before) in enumerate(self.open):
            if before and (before.kind == "unclear" or name == "main"):
                self.open[depth] = tag, path, children, None
                self.text = before.text + self.text
        self.end_block()

    def end_before(self, name: str) -> None:
        """Closes the elements whose end tag may be left out before an element `name`."""
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.open[depth][0]
            if tag in HOLDS_ITEMS or tag in HOLDS_BLOCKS:
                break
            if tag in CLOSED_BY and (CLOSED_BY[tag] is None or name in CLOSED_BY[tag]):
                self.close(tag)

    def close(self, name: str) -> None:
        if all(tag != name for tag, *_ in self.open):
            return
        while True:
            self.end_block()
            tag, path, children, before = self.open.pop()
            if before:
                if before.kind != "comments":
                    self.spare += [block for block in self.blocks[before.blocks:] if ARTICLE.search(block[0], len(path))]
                del self.blocks[before.blocks:], self.styles[before.styles:], self.open[-1][2][before.siblings:]
                self.text = before.text
            else:
                self.styles.append((path, " ".join(children)))
            if tag == name:
                break

    def outline(self) -> str:
        """Hashes of the child sequences and of the texts by path; the same for pages with the same content."""
        found: tuple[dict, dict] = defaultdict(set), defaultdict(set)
        for values, pairs in zip(found, (self.styles, self.blocks)):
            for path, value in pairs:
                values[path].add(xxhash.xxh64_intdigest(value.encode("utf-8", "surrogatepass")) >> 1)
        return json.dumps([{path: sorted(values[path]) for path in sorted(values)} for values in found])

    def article(self, turns: frozenset[str] = frozenset()) -> str:
        """The text that isn't template, and only from article or main elements if those have text.

        Template begins or ends at each path in `turns`. A page with nothing else keeps its text.
        """
        kept = [(path, text) for path, text in self.blocks if not turns or sum(above in turns for above in branches(path)) % 2 == 0] or self.blocks
        main = [text for path, text in kept if ARTICLE.search(path)]
        return " ".join(main or [text for _, text in kept])


def branches(path: str) -> Iterator[str]:
    """The path and all above it."""
    while path:
        yield path
        path = path.rpartition("/")[0]


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))


def outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct outlines of a batch by host."""
    for batch in batches:
        found = {(site, Page(html).outline()) for site, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()) if html}
        yield pa.RecordBatch.from_pylist([{"host": site, "outline": outline} for site, outline in found], pa.schema({"host": pa.string(), "outline": pa.string()}))


def observations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many outlines of a batch have each value at each node; kind 0 counts pages, 1 child sequences, 2 texts."""
    for batch in batches:
        counts: Counter[tuple] = Counter()
        for site, outline in zip(batch["host"].to_pylist(), batch["outline"].to_pylist()):
            styles, texts = json.loads(outline)
            seen = {(path, 0, 0) for path in styles} | {(path, 1, value) for path, values in styles.items() for value in values}
            for path, values in texts.items():
                seen |= {(above, 2, value) for above in branches(path) for value in values}
            counts.update((site, *x) for x in seen)
        columns = zip(*((*key, n) for key, n in counts.items())) if counts else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64(), pa.int64()))],
                                         ["host", "path", "kind", "value", "n"])


def template_turns(pages: DataFrame) -> DataFrame:
    """(host, path) of the nodes of each host's style tree where template begins or ends; `pages` has host and html.

    Unimportant nodes are template. An important node below one isn't, so no menu takes an article with it. Nodes of a
    single page are like the node above.
    """
    distinct = pages.select("host", "html").mapInArrow(outlines, "host string, outline string").distinct()
    seen = distinct.mapInArrow(observations, "host string, path string, kind int, value long, n long")
    n, kind = F.col("n"), F.col("kind")
    spread = n * F.log(n)

    def of(which: int, what: Column) -> Column:
        return F.sum(F.when(kind == which, what).otherwise(0))

    nodes = (seen.groupBy("host", "path", "kind", "value").agg(F.sum("n").alias("n")).groupBy("host", "path")
             .agg(of(0, n).alias("pages"), of(1, n).alias("styles"), of(1, spread).alias("style_spread"), of(2, n).alias("texts"), of(2, spread).alias("text_spread"))
             .where((F.col("pages") > 1) & (F.col("texts") > 0)))
    presentation = (F.log("styles") - F.col("style_spread") / F.col("styles")) / F.log("pages")
    content = 1 - F.col("text_spread") / (F.col("texts") + UNSEEN_TEXTS) / F.log("pages")
    importance = PRESENTATION_SHARE * presentation + (1 - PRESENTATION_SHARE) * content
    nodes = checkpoint(nodes.select("host", "path", F.regexp_replace("path", "/[^/]*$", "").alias("parent"), (importance < LEAST_IMPORTANCE).alias("template")))
    above = nodes.select("host", F.col("path").alias("parent"), F.col("template").alias("above"))
    return nodes.join(above, ["host", "parent"], "left").where(F.col("template") != F.coalesce("above", F.lit(False))).select("host", "path")


@F.pandas_udf(StringType())
def _main_text(html: pd.Series, turns: pd.Series) -> pd.Series:
    return pd.Series([Page(page or "").article(frozenset(() if paths is None else paths)) for page, paths in zip(html, turns)], dtype=object)


main_text = _main_text.asNondeterministic()  # else each use of the text, such as its length, parses the page again


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) per row of `pages` (page_id, url, html); a null html or one without an article gives ''.

    Pages without a host in their url share a tree.
    """
    pages = pages.select("page_id", "url", "html", F.coalesce(host(F.col("url")), F.lit("")).alias("host"))
    turns = checkpoint(template_turns(pages).groupBy("host").agg(F.collect_list("path").alias("turns")))
    if (turns.agg(F.sum(F.size("turns"))).first()[0] or 0) <= BROADCAST_ROWS:
        turns = F.broadcast(turns)
    return pages.join(turns, "host", "left").select("page_id", "url", main_text("html", "turns").alias("text"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract(read(spark, folder, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
