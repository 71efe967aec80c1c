"""Connected components of a graph whose edges are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.storage import saved


def _to_least_neighbour(edges: DataFrame, upward: bool) -> DataFrame:
    """Link neighbours of each node (only larger, or only smaller ones) to its least neighbour or itself."""
    both = edges if not upward else edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    linked = both.join(least, "a")
    if upward:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select("a", F.col("least").alias("b"))
    return linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(own)


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node that has an edge (``node``) with the smallest node it can reach (``component``).

    ``edges`` has two columns of one type; their order and repeats do not
    matter.  Stars grow around the smallest nodes, in a number of steps that is
    logarithmic in the longest path.
    """
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    now, before = saved(now, "edges"), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
        before = state
        grown = _to_least_neighbour(now, True).where("a <> b").distinct()
        now = saved(_to_least_neighbour(grown, False).where("a <> b").distinct(), "edges")
