"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkframe.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b): the component is its smallest node.

    In turns, every node links its larger neighbours to its smallest one (large star), and
    its smaller neighbours and itself (small star), until each component is a star around its
    smallest node. The rounds grow with the logarithm of a component's size. Links with a
    null are left out.
    """
    edges = materialize(links.dropna().select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    loops = edges.where("a = b")
    edges, before = edges.where("a > b"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        edges = both.where("b > a").join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        edges = edges.join(least, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
        edges = materialize(edges.select("e.a", "e.b").where("a > b").distinct())
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node")).union(loops.select("a")).distinct()
    roots = roots.join(edges.select(F.col("a").alias("node")), "node", "left_anti")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("node", F.col("node").alias("component")))
