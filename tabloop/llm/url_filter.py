"""URL verdicts: rules by host and path, and boosted trees for the urls that no rule fits.

The urls that rules judge are the labels. The trees see only the url's letters: its length and depth, its share of
digits, the entropy of its characters, its number of parameters, and how often labelled urls with the same host suffix
were blocked. They never see which rule made a label, and no url's own label is part of its figures: those come from
the other folds of labelled urls. Where a domain has labels, they shift the trees' probability a little.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tabloop.llm.tables import checkpoint, read

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BROADCAST_ROWS = 100_000
TRAINING_ROWS = 200_000
FOLDS = 5
DOMAIN_WEIGHT = 0.2  # of the domain's own block rate against the trees' probability
SEED = 5


@dataclass(frozen=True)
class Rule:
    """Fits a host and its subdomains where the path starts with `path`."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path without parameters; both empty for a null or a url without `://`."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    found = F.coalesce(url, F.lit(""))
    return F.translate(F.regexp_extract(found, parts, 1), ASCII_UPPER, ASCII_LOWER), F.regexp_extract(found, parts, 2)


def first_rule(host: Column, path: Column, rules: Sequence[Rule], value: str | None = None) -> Column:
    """The longest fitting rule, or its verdict; null if none fits."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(str(rule))):
        found = F.when(rule.fits(host, path), F.lit(getattr(rule, value) if value else str(rule))).otherwise(found)
    return found


def lexical(url: str) -> list[float]:
    """Length, path depth, share of digits, entropy of characters, parameters, hyphens and length of the longest part."""
    size = len(url)
    if not size:
        return [0.0] * 7
    entropy = math.log2(size) - sum(n * math.log2(n) for n in Counter(url).values()) / size
    place, _, query = url.partition("?")
    parts = place.partition("://")[2].split("/")
    return [float(size), float(len(parts) - 1), sum(map(str.isdigit, url)) / size, entropy,
            float(query.count("&") + bool(query)), float(url.count("-")), float(max(map(len, parts)))]


@F.pandas_udf(ArrayType(DoubleType()))
def lexical_features(urls: pd.Series) -> pd.Series:
    return pd.Series([lexical(url or "") for url in urls], dtype=object)


def judge(pages: DataFrame, rules: Sequence[Rule] = RULES, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """(page_id, host, path, rule, verdict) per row of `pages` (page_id, url).

    The trees learn from at most about `training_rows` labelled rows, chosen by hash of the url; the suffix statistics
    cover all. With labels of one kind only, that kind is the verdict; without labels it is allow.
    """
    host, path = host_and_path(F.col("url"))
    rows = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    host, path = F.col("host"), F.col("path")
    rows = checkpoint(rows.select(
        "page_id", "host", "path", first_rule(host, path, rules).alias("rule"), first_rule(host, path, rules, "verdict").alias("label"),
        lexical_features("url").alias("lexical"), F.xxhash64("url").alias("draw"),
        *(F.substring_index("host", ".", -n).alias(f"suffix_{n}") for n in (1, 2))))
    counts = {row.label: row["count"] for row in rows.where("label is not null").groupBy("label").count().collect()}
    shown = ["page_id", "host", "path", "rule"]
    if len(counts) < 2:
        return rows.select(*shown, F.coalesce("label", F.lit(next(iter(counts), "allow"))).alias("verdict"))
    share = counts["block"] / sum(counts.values())
    blocked = (F.col("label") == "block").cast("double")
    labelled, fold = rows.where("label is not null"), F.pmod("draw", F.lit(FOLDS))
    for name in ("suffix_1", "suffix_2"):
        sums = [F.array(*(F.sum(F.when(fold == i, value).otherwise(0.0)) for i in range(FOLDS))).alias(f"{name}_{kind}")
                for kind, value in (("blocked", blocked), ("labelled", F.lit(1.0)))]
        rates = checkpoint(labelled.groupBy(name).agg(*sums))
        rows = rows.join(F.broadcast(rates) if rates.count() <= BROADCAST_ROWS else rates, name, "left")

    def total(name: str) -> Column:
        """Over the folds that the url itself isn't labelled in."""
        own = F.when(F.col("label").isNotNull(), F.get(name, fold)).otherwise(0.0)
        return F.coalesce(F.aggregate(name, F.lit(0.0), lambda a, b: a + b) - own, F.lit(0.0))

    rates = [(total(f"{name}_blocked") + share) / (total(f"{name}_labelled") + 1) for name in ("suffix_1", "suffix_2")]
    domain = total("suffix_2_blocked") / F.nullif(total("suffix_2_labelled"), F.lit(0.0))
    rows = rows.select(*shown, "label", "draw", array_to_vector(F.concat("lexical", F.array(*rates))).alias("features"), blocked.alias("blocked"), domain.alias("domain"))
    part = min(1.0, training_rows / sum(counts.values()))
    sample = checkpoint(rows.where(F.col("label").isNotNull() & (F.pmod("draw", F.lit(1_000_000)) < int(part * 1_000_000))).select("features", "blocked"))
    trees = GBTClassifier(featuresCol="features", labelCol="blocked", maxIter=10, maxDepth=4, seed=SEED).fit(sample)
    bad = F.get(vector_to_array("probability"), F.lit(1))
    bad = F.coalesce(DOMAIN_WEIGHT * F.col("domain") + (1 - DOMAIN_WEIGHT) * bad, bad)
    return trees.transform(rows).select(*shown, F.coalesce("label", F.when(bad > 0.5, "block").otherwise("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return judge(read(spark, folder, "pages"))
