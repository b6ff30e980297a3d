"""Connected components of a graph given as an edge table.

Each round replaces the edges by stars in two steps: first every node hands its
larger neighbours to the smallest node it knows, then its smaller ones. The number
of rounds grows with the logarithm of the longest chain, not with its length. Both
steps are a combining minimum per node and a join, so a node with very many edges
costs one partial minimum per task, and its rows can be split in the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch


def _digest(edges: DataFrame):
    """Row count and hash sum: equal for equal edge sets."""
    return edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest).distinct()


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of ``edges`` that has a link to another node.

    ``edges`` has two columns of one orderable type; NULL ends and self-links are
    ignored. ``component`` is the smallest node of the component.
    """
    a, b = (F.col(c) for c in edges.columns)
    table = scratch.save(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(a.isNotNull() & b.isNotNull() & (a != b)).distinct(),
        "edges-0",
    )
    seen, step = _digest(table), 0
    while seen[0]:
        large = scratch.save(_large_star(table), f"stars-{step}")
        new = scratch.save(_small_star(large), f"edges-{step + 1}")
        scratch.drop(f"stars-{step}")
        scratch.drop(f"edges-{step}")
        table, before, step = new, seen, step + 1
        seen = _digest(table)
        if seen == before:
            break
    return table.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        table.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
