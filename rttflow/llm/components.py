"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rttflow.llm.tables import staged


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a``, ``b``) that is not itself the root, its component's smallest node.

    Each round hangs a node's larger neighbours on the smallest one, then its
    smaller neighbours, until the links are stars around the roots. A round
    needs sums by node and joins only, and a path shrinks to half or less.
    """

    def hang(links: DataFrame) -> DataFrame:
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        larger = both.where("b > a").join(least, F.col("a") == F.col("of"))
        return larger.select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()

    def gather(links: DataFrame) -> DataFrame:
        least = links.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("m"))
        smaller = links.join(least, F.col("a") == F.col("of")).where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        return smaller.union(least.select("of", "m")).distinct()

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links = staged(links, "links")
    before = None
    while before != (now := state(links)) and now[0]:
        before = now
        links = staged(gather(hang(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
