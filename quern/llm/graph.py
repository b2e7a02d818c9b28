"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quern.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id for every id in ``links`` (columns ``a`` and ``b``).

    Returns ``id`` and ``component``.  Each round links the larger neighbours of
    every id to its smallest neighbour, then the smaller ones likewise, until the
    graph is a set of stars.  The number of rounds grows with the logarithm of the
    longest path.  Rounds are checkpointed.  An id with very many neighbours is
    handled by joins and partial aggregates, never as one group in memory.
    """
    def lowest_linked(pairs: DataFrame, larger_only: bool) -> DataFrame:
        lowest = pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
        joined = pairs.join(lowest, "u")
        if larger_only:
            return joined.where("v > u and v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        return (joined.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                .union(lowest.where("u != low").select("u", F.col("low").alias("v"))))

    edges = cut_lineage(links.where("a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = lowest_linked(both, larger_only=True)
        edges = cut_lineage(lowest_linked(large, larger_only=False).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return (edges.select(F.col("u").alias("id"), F.col("v").alias("component"))
            .union(edges.select("v", "v")).distinct())
