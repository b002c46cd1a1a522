"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.storage import stored


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the smallest of them (all larger ones, or all not larger)."""
    both = edges.unionByName(edges.selectExpr("b AS a", "a AS b")) if larger_only else edges
    # In edges a > b, so without the mirrored half a node sees only smaller neighbours.
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    linked = both.join(least, "a")
    found = linked.where("b > a").selectExpr("b AS a", "m AS b") if larger_only else linked.selectExpr("b AS a", "m AS b").union(least.selectExpr("a", "m AS b"))
    return found.where("a != b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node that has an edge, itself included: node, component.

    ``edges`` has a and b of one orderable type; loops, repeats and either direction are fine.
    Each round turns every neighbourhood into a star around its smallest node, first towards
    larger, then towards smaller neighbours, until only stars are left. Rounds grow with the
    logarithm of the longest chain. No round holds a component in one task.
    """
    edges = stored(edges.where("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct(), "edges")
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == state:
            break
        state = now
        edges = stored(_towards_smallest(_towards_smallest(edges, True), False), "edges")
    return edges.selectExpr("a AS node", "b AS component").union(edges.selectExpr("b AS node", "b AS component").distinct())
