"""Connected components of a link table, by repeated grouping on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Maps every linked node (``a`` or ``b``, both long) to the smallest one it can reach.

    Every round hangs each node's neighbours on its smallest neighbour, first the
    larger ones, then the smaller ones, until all hang on the smallest node of their
    component. Minima are combined before the shuffle, so hubs do no harm. Returns
    ``node`` and ``component`` for all nodes but the smallest of each component.
    """
    edges = links.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        digest = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum("b")).first()
        if digest == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = digest
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.union(lowest).distinct().checkpoint()
