"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.lineage import saved


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on its least one."""
    if large:
        pairs = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        pairs = edges  # a > b already
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least"))
    joined = pairs.join(least, F.col("a") == F.col("node"))
    if large:
        hung = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        hung = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(
            least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return hung.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its least node) for every node with an edge.

    ``edges`` has two columns of integers; loops and repeated edges don't
    matter.  Alternates large and small stars (Kiveris et al. 2014) until
    every node hangs on its component's least node.  No neighbourhood is ever
    gathered in one place.
    """
    first, second = edges.columns
    edges = saved(edges.select(F.greatest(first, second).alias("a"),
                               F.least(first, second).alias("b")).where("a != b").distinct())
    state = None
    while True:
        new = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state:
            break
        state = new
        edges = saved(_stars(_stars(edges, large=True), large=False))
    least = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(least)
