"""Connected components of an edge table, by alternating stars; nothing is collected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.inputs import stored


def _towards_least(links: DataFrame, larger: bool) -> DataFrame:
    """Connect each node's neighbours to the least node around it: the larger ones, or the smaller ones and itself."""
    around = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = links.join(around, "a")
    if larger:
        return moved.where(F.col("b") > F.col("a")).select("b", "least")
    return moved.select("b", "least").union(around.select("a", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each node of `edges` (a, b) can reach: node, component.

    Each round halves the longest way to the least node or better, and moves
    about as many rows as there are edges. Edges with a null are ignored.
    """
    down = stored(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        F.col("a") != F.col("b")).distinct())
    while True:
        both = down.union(down.select("b", "a"))
        large = _towards_least(both, larger=True).toDF("a", "b").where("a != b").distinct()
        small = _towards_least(large, larger=False).toDF("a", "b").where("a != b").distinct()
        new = stored(small)
        # Stars only: every node has one neighbour, and no centre is itself a leaf.
        settled = new.groupBy("a").count().where("count > 1").isEmpty() and new.join(
            new.select(F.col("a").alias("b")), "b", "left_semi").isEmpty()
        down = new
        if settled:
            break
    leaves = down.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return leaves.union(down.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
