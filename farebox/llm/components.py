"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.sources.workspace import checkpoint_folder


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's greater neighbours to its least neighbour."""
    both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
    least = both.groupBy("hi").agg(F.min("lo").alias("least"))
    return (
        both.join(least, "hi")
        .where("lo > hi")
        .select(F.col("lo").alias("hi"), F.least("hi", "least").alias("lo"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its lesser neighbours to the least of them."""
    least = edges.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = edges.join(least, "hi").where("lo <> least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.unionByName(least.withColumnRenamed("least", "lo")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``edges(a, b)``, both of type long.

    The component is the least node reachable. Self-loops and edges with a
    null end are ignored, so a node that has only those is left out. Star
    contraction takes about log(n) rounds; each is checkpointed.
    """
    checkpoint_folder(edges.sparkSession)
    now = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct()
        .checkpoint()
    )
    mark = None
    while True:
        now = _small_star(_large_star(now)).checkpoint()
        last, mark = mark, now.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))
        ).first()
        if mark == last:
            return now.select(F.col("hi").alias("id"), F.col("lo").alias("component")).unionByName(
                now.select(F.col("lo").alias("id"), F.col("lo").alias("component")).distinct()
            )
