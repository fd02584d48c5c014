"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to.

    ``links`` has the columns ``a`` and ``b`` of one type; direction, repeats and
    loops don't matter. Only linked nodes are returned. Each round points every
    node at the smallest label among its neighbours and then at that label's own
    label, so that the number of rounds grows with the logarithm of the longest
    path. Nothing but counts reaches the driver.
    """
    pairs = links.where("a != b").select("a", "b")
    both = written(pairs.union(pairs.select("b", "a")).distinct(), "links")
    labels = written(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")),
        "labels",
    )
    while True:
        near = (
            both.join(labels, both["b"] == labels["node"])
            .groupBy(F.col("a").alias("near"))
            .agg(F.min("component").alias("smallest"))
        )
        pulled = labels.join(near, F.col("node") == F.col("near")).select(
            "node", F.least("component", "smallest").alias("next"), F.col("component").alias("was")
        )
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("above"))
        moved = written(
            pulled.join(roots, F.col("next") == F.col("root"), "left").select(
                "node", F.least("next", "above").alias("component"), "was"
            ),
            "labels",
        )
        labels = moved.select("node", "component")
        if moved.where("component != was").isEmpty():
            return labels
