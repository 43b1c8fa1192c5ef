"""Connected components of a table of links, without ever gathering them in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str = "components") -> DataFrame:
    """For every node of ``links`` (long columns ``a`` and ``b``), the smallest node it can reach.

    Returns ``node`` and ``component``. Every round hangs each node's larger neighbours, then its
    smaller ones, below its smallest neighbour, which needs about log(n) rounds; the number of links
    never grows. Nodes without links, links to oneself and nulls give no row.
    """
    stars = scratch.save(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{name}-0")
    before, turn = None, 0
    while (state := stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != before:
        before, turn = state, turn + 1
        both = stars.union(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("root"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("x"))
        stars = scratch.save(small.select("x.*").where("a <> b").distinct(), f"{name}-{turn}")
        scratch.drop(f"{name}-{turn - 1}")
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        stars.select("b", "b").distinct())
