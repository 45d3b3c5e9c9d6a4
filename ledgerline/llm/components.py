"""Connected components of a graph that no single task holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import work_dir


# Edges of a task: a graph of few edges costs more in small files than in rows.
PARTITION_EDGES = 1_000_000


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node of ``edges``; ``component`` is the
    smallest node reachable.

    Alternates large-star and small-star steps: every step points a node's
    neighbours at the smallest node it knows, until all edges are stars around
    their smallest node.  The number of steps grows with the logarithm of the
    longest path.  In the large-star step a node can have very many neighbours;
    its smallest one is checkpointed before it is joined back, so both join
    inputs are plain exchanges and Spark can split that node over several tasks.
    """
    work_dir(edges.sparkSession)
    edges = (edges.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct().checkpoint())
    seen, parts = None, edges.count() // PARTITION_EDGES + 1
    while True:
        both = edges.union(edges.select("v", "u"))
        edges = _towards_smallest(both, _smallest(both).coalesce(parts).checkpoint(), F.col("v") > F.col("u"))
        edges = _towards_smallest(edges, _smallest(edges), F.lit(True)).distinct().coalesce(parts).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")),
                        F.bit_xor(F.xxhash64("v", "u"))).first()
        if now == seen:
            roots = edges.select(F.col("v").alias("node")).distinct()
            return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(roots.select("node", F.col("node").alias("component"))))
        seen = now


def _smallest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _towards_smallest(edges: DataFrame, smallest: DataFrame, kept) -> DataFrame:
    """Link each ``u`` and its ``kept`` neighbours to the smallest node around ``u``."""
    moved = edges.where(kept).join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = smallest.select("u", F.col("m").alias("v"))
    return moved.union(own).where(F.col("u") > F.col("v"))
