"""Breadth-first search over an edge DataFrame, one join per level.

Each level joins the current frontier to the edges, removes pairs already reached, and is checkpointed
to the session's shared checkpoint folder so the lineage stays one level deep and a lost executor only
recomputes the current level. The driver loops once per level (at most the number of distinct nodes),
never over rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.context import checkpoint_root


def shortest_hops(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(origin, destination, hops): the least number of edges from every node with an outgoing edge to
    every other node it reaches. A node never lists itself."""
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("_from"), F.col(dst).alias("_to")).where(
        F.col("_from").isNotNull() & F.col("_to").isNotNull() & (F.col("_from") != F.col("_to"))
    ).distinct().checkpoint()
    frontier = e.select(F.col("_from").alias("origin"), F.col("_to").alias("destination"), F.lit(1).alias("hops"))
    reached = frontier
    hops = 1
    while True:
        hops += 1
        step = (
            frontier.join(e, F.col("destination") == F.col("_from"))
            .select("origin", F.col("_to").alias("destination"))
            .where(F.col("origin") != F.col("destination"))
            .distinct()
            .join(reached.select("origin", "destination"), ["origin", "destination"], "left_anti")
            .withColumn("hops", F.lit(hops))
            .checkpoint()
        )
        if step.isEmpty():
            break
        reached = reached.unionByName(step)
        frontier = step
    return reached.select("origin", "destination", F.col("hops").cast("int"))
