"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node each node of ``links`` (a, b) can reach, as (node, root).

    Each pass ties every node's neighbours to the smallest of them, first
    the larger ones and then the smaller ones, until only stars around the
    roots are left. Passes grow with the logarithm of the longest path. A
    hub's links are joined to one row about it, never gathered in one place.
    """
    stars = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = saved(larger.where("a != b").distinct(), "links")
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("link"))
        stars = saved(smaller.select("link.*").where("a != b").distinct(), "links")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            roots = stars.select("b").distinct().select(F.col("b").alias("node"), F.col("b").alias("root"))
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
        state = now
