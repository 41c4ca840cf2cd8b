"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node reachable from every node that has an edge: node, component.

    Reads src and dst (longs). Each step links every node's larger neighbours
    to its least neighbour, then every node and its smaller neighbours to the
    least of them, until each component is a star around its least node. The
    steps grow with the logarithm of the component's size, and each step's
    edges are checkpointed, so a lost executor repeats one step at most.
    """
    pairs = edges.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
    pairs = pairs.where(F.col("high") != F.col("low")).distinct().checkpoint()
    before = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("least"))
        # Larger neighbours of each node join the least node around it.
        least = least.select(F.col("high").alias("low"), F.least("high", "least").alias("least"))
        large = pairs.join(least, "low").select("high", F.col("least").alias("low")).distinct()
        # Smaller neighbours of each node, and the node itself, join the least of them.
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
        small = small.where(F.col("high") != F.col("low"))
        pairs = small.unionByName(least.select("high", F.col("least").alias("low"))).distinct().checkpoint()
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    centres = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(centres)
