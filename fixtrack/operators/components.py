"""Connected components of a graph too large for one machine.

Alternates two steps until nothing changes: every node passes the smallest
neighbour it knows to its larger neighbours, then to its smaller ones. Each
step keeps the components as they are and roughly halves the longest path, so
a few rounds suffice. Every round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fixtrack.sources.storage import stored


def _hand_over(edges: DataFrame) -> DataFrame:
    """For rows (node, other): links the smallest of each node's neighbours and itself to all the rest."""
    least = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    # The join, unlike a list per node, lets Spark split a node with very many links.
    linked = edges.join(least, "node")
    return linked.select(F.col("other").alias("node"), F.col("least").alias("other")).union(
        least.select("node", F.col("least").alias("other"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node with a link.

    ``edges`` has two columns of one type that give each link once, in either
    direction. Loops and repeated links are fine; rows with a null are ignored.
    """
    a, b = edges.columns
    real = edges.where(F.col(a) != F.col(b))
    links = stored(real.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    state = None
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        outward = _hand_over(both).where("node > other").distinct()
        inward = _hand_over(outward).where("node > other").distinct()
        links = stored(inward, "links")
        seen = links.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        ).first()
        if seen == state:
            break
        state = seen
    roots = links.select(F.col("other").alias("node")).distinct()
    return links.select("node", F.col("other").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
