"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunlin.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable over ``links`` (``a``, ``b``).

    Each round, every node joins the neighbour, or itself, that comes first in
    an order drawn anew, and links are redrawn between the joined nodes.  A
    constant share of the nodes goes in each round, whatever the graph's
    shape, and no task ever holds a component.  Nodes without links and null
    ends are not returned.
    """
    edges = cut_lineage(links.where("a <> b").select("a", "b").distinct())
    nodes, turn = None, 0
    while not edges.isEmpty():
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        both = both.unionByName(both.select("a", F.col("a").alias("b")))
        joined = cut_lineage(
            both.groupBy("a").agg(F.min(F.struct(F.xxhash64("b", F.lit(turn)).alias("draw"), F.col("b").alias("to")))["to"].alias("to"))
        )
        if nodes is None:
            nodes = joined.select(F.col("a").alias("node"), F.col("to").alias("label"))
        else:
            nodes = nodes.join(joined, nodes["label"] == joined["a"], "left").select(
                "node", F.coalesce("to", "label").alias("label")
            )
        nodes = cut_lineage(nodes)
        ends = joined.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        edges = cut_lineage(
            edges.join(joined, "a").join(ends, "b").where("to <> to_b")
            .select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b")).distinct()
        )
    if nodes is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    least = nodes.groupBy("label").agg(F.min("node").alias("component"))
    return nodes.join(least, "label").select("node", "component")
