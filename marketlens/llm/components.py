"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.checkpoints import reliable_checkpoint


def _least_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root`` (the least node of its component) for every node of ``edges`` (``a``, ``b``).

    Alternates two steps that point nodes at their least neighbour until the
    edges form one star per component, which takes about log(n) rounds.  Edges
    stay distributed and each round starts from a stored copy.  Self-loops and
    repeated edges do no harm; no edges give no rows.
    """
    pairs = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    before = None
    while True:
        pairs = reliable_checkpoint(pairs)
        state = pairs.agg(F.count("u"), F.sum(F.hash("u", "v").cast("long"))).first()
        if state == before or not state[0]:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).union(pairs.select("v", "v").distinct())
        before = state
        # Neighbours above a node move to the least node around it.
        both = pairs.union(pairs.select("v", "u"))
        least = _least_neighbour(both).select("u", F.least("u", "m").alias("m"))
        above = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Neighbours below a node move to the least of them, and so does the node.
        least = _least_neighbour(above)
        below = above.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = below.union(least.select("u", "m")).distinct()
