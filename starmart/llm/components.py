"""Connected components of a large graph, with every step a join over stored edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Components of the undirected edges (a, b): one row (node, root) per node, the root being its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. Long chains halve, so rounds
    grow with the logarithm of the longest path. Self-loops and repeated edges are
    harmless; no edges give no rows.
    """
    current = _oriented(edges.select(F.col("a").cast("long"), F.col("b").cast("long")))
    current = stored(current, "components")
    state = _state(current)
    while True:
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, F.col("b") > F.col("a"))
        small = _to_smallest(_oriented(large), F.lit(True), keep_own=True)
        current = stored(_oriented(small), "components")
        after = _state(current)
        if after == state:
            break
        state = after
    roots = current.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("root"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _oriented(edges: DataFrame) -> DataFrame:
    """Distinct edges with the larger node first."""
    return edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _to_smallest(edges: DataFrame, chosen, keep_own: bool = False) -> DataFrame:
    """Link the chosen neighbours b of each node a, and a itself if asked, to the smallest node a knows."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = edges.where(chosen).join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("low").alias("b"))) if keep_own else moved


def _state(edges: DataFrame) -> tuple:
    """A fingerprint of the edge set."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
