"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moneytrail.sources.catalog import store_rows


def connected_components(links: DataFrame) -> DataFrame:
    """`id` and `root`, the smallest id of its component, for every id in `links` (a, b) that is not a root itself.

    Links are turned into stars in alternating steps: first every node ties its
    larger neighbours to its smallest one, then its smaller ones.  Each step
    reduces before it joins, and the number of steps grows with the logarithm
    of the longest chain.  Ids may be numbers or text; links with a null end
    count for nothing.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = store_rows(small.union(least).distinct())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = state
