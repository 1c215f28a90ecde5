"""Connected components of an undirected graph that is given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of an edge, root being the least node reachable.

    `edges` has two columns of one orderable type, a and b.  Each round first
    links every node's larger neighbours to its least neighbour, then its smaller
    ones, until the edges are stars around the least nodes.  Rounds grow with the
    logarithm of the longest path.  Each round is checkpointed, so a lost
    executor costs one round at most.  Null nodes and loops have no effect.
    """
    edges = edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").where("a > b").distinct().checkpoint()
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).selectExpr("a", "least(a, m) AS m")
        larger = both.where("b > a").join(least, "a").selectExpr("b AS a", "m AS b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").selectExpr("if(b = m, a, b) AS a", "m AS b")
        edges = smaller.where("a > b").distinct().checkpoint()
    return edges.selectExpr("a AS node", "b AS root").unionByName(edges.selectExpr("b AS node", "b AS root").distinct())
