"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelytics.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: (node, component) of (a, b) links.

    Each round a node takes the smallest label among itself and its neighbours,
    then the label of that label, so labels travel twice as far every round.
    Nodes and labels stay distributed.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")),
                    "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a")
                .agg(F.min("component").alias("nearest")))
        taken = (labels.join(near, labels["node"] == near["a"])
                 .select("node", F.col("component").alias("old"), F.least("component", "nearest").alias("component")))
        ahead = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        moved = stored(taken.join(ahead, "component")
                       .select("node", "old", F.least("component", "further").alias("component")), "labels")
        changed = moved.filter("old != component").limit(1).count()
        labels = moved.select("node", "component")
        if not changed:
            return labels
