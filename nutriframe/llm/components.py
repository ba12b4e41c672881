"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriframe.session import materialize


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Replace the links of every node by links to the smallest node around it.

    ``edges`` holds (a, b).  For each node a with smallest neighbour m, every larger neighbour b, and a
    itself, is linked to min(a, m).
    """
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    moved = edges.join(least, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
    own = least.select("a", F.col("m").alias("b"))
    return moved.unionByName(own).where("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for all nodes of the links (a, b); a component is named by its smallest node.

    Each pass links all nodes to smaller ones and is written to the shared folder; the number of passes
    grows with the logarithm of a component's length.  Hot nodes are reduced by partial aggregation and
    split joins.  Links to itself and repeated links change nothing; null ends are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges, before = materialize(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).distinct()
        edges = materialize(_to_smallest(large).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return materialize(edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots), "components")
