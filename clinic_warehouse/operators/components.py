"""Connected components of a graph given as links.

Each round replaces links by links to the lowest neighbour, first for a node's
higher neighbours, then for its lower ones, until every component is a star
around its lowest node. Rounds grow with the logarithm of the longest path.
The lowest neighbours are aggregated before they are joined back, so a node
with very many links is combined map-side and its join can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_warehouse.session import ensure_checkpoint_dir


def _star(edges: DataFrame, higher: bool) -> DataFrame:
    """Link each node's higher (or lower) neighbours to its lowest neighbour.

    ``edges`` has rows with ``a`` > ``b``.
    """
    back = edges.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = edges.unionByName(back) if higher else edges
    lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = (back if higher else edges).join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    if not higher:
        moved = moved.unionByName(lowest.select("a", F.col("low").alias("b")))
    return moved.filter("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its lowest reachable node, for every node of ``links`` but the lowest ones.

    ``links`` has two columns of one type; null ends and links of a node to
    itself are ignored. A node that is missing in the result is its own
    component's lowest.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(a.isNotNull() & b.isNotNull() & (a != b))
    edges = edges.distinct().checkpoint()
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        edges = _star(_star(edges, higher=True), higher=False).checkpoint()
