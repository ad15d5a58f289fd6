"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabloop.llm.tables import checkpoint


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node in `links` (a, b); root is the smallest node of its component.

    Every round first hangs each node's larger neighbours on the smallest node around it, then each node on the
    smallest of its smaller neighbours. The number of links never grows, and stars are left after a number of rounds
    that grows with the logarithm of the component size. Each round is stored, so its lineage stays short.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        large = both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        links = checkpoint(small.select("link.*").where("a <> b").distinct())
        state = tuple(links.agg(F.count("*"), F.sum(F.hash("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    roots = links.select(F.col("b").alias("a"), "b").distinct()
    return links.union(roots).toDF("node", "root")
