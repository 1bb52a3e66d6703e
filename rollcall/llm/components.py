"""Connected components of a link table, by shuffles alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.sources.sinks import cut_lineage


def _nearest(links: DataFrame) -> DataFrame:
    """Smallest node that each node ``a`` links to, or itself."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    joined = both.join(_nearest(both), "a").where("b > a")
    return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    low = _nearest(links)
    joined = links.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return joined.union(low.select("a", F.col("low").alias("b"))).where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node of its component.

    ``links`` has two columns of one orderable type; self-links and NULLs are
    ignored.  Returns ``node, root`` for every node but the roots.  The links
    turn into one star for each component by large-star and small-star steps,
    whose number grows with the logarithm of the longest chain.  Each round is
    a checkpoint, so a lost executor costs one round at most.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = cut_lineage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                        .where(a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    state = None
    while True:
        now = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if now == state or not now[0]:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state, stars = now, cut_lineage(_small_star(_large_star(stars)))
