"""Connected components of a graph held as a table of edges.

Alternates the two star operations of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014): every node links its larger neighbours, then
its smaller ones, to the smallest node it knows.  Long chains shrink by a
constant factor per pass, so the number of passes follows the logarithm of the
longest chain and not its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.checkpoints import materialize


def _to_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each ``src`` to the smallest node among them and ``src``."""
    smallest = links.groupBy("src").agg(F.min("dst").alias("_low")).select("src", F.least("src", "_low").alias("_low"))
    joined = links.join(smallest, "src")
    if larger_only:
        moved = joined.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("_low").alias("dst"))
    else:
        moved = joined.select(F.col("dst").alias("src"), F.col("_low").alias("dst")).unionByName(
            smallest.select("src", F.col("_low").alias("dst"))
        )
    return moved.where(F.col("src") != F.col("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` where ``component`` is the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` in either direction; nodes
    without an edge to another node are left out unless they link to
    themselves.  Each pass is checkpointed, so lineage stays short.
    """
    nodes = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    nodes = materialize(nodes.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    alone = nodes.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node"))
    stars, seen = nodes.where(F.col("src") != F.col("dst")), None
    while True:
        both_ways = stars.unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        # both operations keep links pointing from the larger to the smaller node
        stars = materialize(_to_smallest(_to_smallest(both_ways, larger_only=True), larger_only=False))
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    members = stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = stars.select(F.col("dst").alias("node")).unionByName(alone.join(members, "node", "left_anti")).distinct()
    return members.unionByName(roots.select("node", F.col("node").alias("component")))
