"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportkit.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """Each node of an edge table (``a``, ``b``) with its component's smallest node.

    Alternates the large-star and small-star steps until nothing changes: every
    node links its neighbours to the smallest of them, which makes each
    component a star.  A node's neighbours are only ever reduced to their
    minimum, so one with very many of them is no problem.  Returns ``node`` and
    ``component``; nodes that only touch themselves are left out.
    """
    stars = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    seen = None
    while True:
        state = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if state == seen or not state[0]:
            break
        seen = state
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        stars = stored(lowest.select("a", F.col("low").alias("b")).unionByName(small).distinct())
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
