"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named by its smallest node.

    Every round gives a node the smallest name among its neighbours and then
    the name of that name, so long chains shorten quickly.  Each round's names
    are a table in the shared folder.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    names = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "names")
    while True:
        offered = edges.join(names, edges.b == names.node).groupBy("a").agg(F.min("component").alias("offer"))
        lower = names.join(offered, F.col("node") == F.col("a"), "left").select(
            "node", F.col("component").alias("old"), F.least("component", "offer").alias("near")
        )
        far = names.select(F.col("node").alias("near"), F.col("component").alias("far"))
        moved = stored(lower.join(far, "near", "left").select("node", "old", F.least("near", "far").alias("component")), "names")
        names = moved.select("node", "component")
        if not moved.where("component < old").limit(1).count():
            return names
