"""Connected components of a graph that no single machine could hold.

Alternates the two star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014): each round joins every edge with the smallest
neighbour of its node, so only per-node minima are gathered and a node with
very many neighbours stays an ordinary skewed join that Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangecover.sources.workspace import checkpoint_root


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node with an edge; component is its smallest node.

    Edges have no direction. Repeated edges and self-loops change nothing,
    edges with a null end are ignored, and nodes that only have self-loops
    are left out, like nodes without edges.
    """
    checkpoint_root(edges.sparkSession)
    a, b = F.col(left), F.col(right)
    links = edges.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    before = None
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if state == before or state[0] == 0:
            break
        before = state
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of its neighbourhood."""
    ends = F.array(F.struct(F.col("hi").alias("node"), F.col("lo").alias("other")), F.struct(F.col("lo").alias("node"), F.col("hi").alias("other")))
    both = links.select(F.inline(ends))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    larger = both.where("other > node").join(least, "node")
    return larger.select(F.col("other").alias("hi"), F.least("least", "node").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    pairs = F.array(F.struct(F.col("hi"), F.col("least").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo")))
    return links.join(least, "hi").select(F.inline(pairs)).where("hi != lo").distinct()
