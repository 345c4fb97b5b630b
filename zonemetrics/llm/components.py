"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonemetrics.llm.common import store


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link.

    ``links``: columns ``a`` and ``b`` (long), undirected, repeats allowed. Returns
    ``node`` and ``root``, the smallest node that can be reached, roots included.

    Every round hangs each node's neighbours on the smallest of them, first the larger
    neighbours, then the smaller ones, until all links lead to a root. The number of rounds
    grows with the logarithm of the longest chain. Each round's links are stored.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return pairs.join(least, "a")

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = store(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "links")
    before, now = None, state(pairs)
    while before != now:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = hang(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a != b").distinct()
        smaller = hang(larger)
        pairs = store(smaller.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
                      .union(smaller.select("a", F.col("least").alias("b"))).distinct(), "links")
        before, now = now, state(pairs)
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        pairs.select("b", "b").distinct())
