"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node reachable, for all nodes of `links` (a, b).

    Each round a node takes the smallest label among its neighbours and then that label's own
    label, so long chains shrink fast. Rounds end when no label changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        heard = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("heard"))
        lower = labels.join(heard, F.col("node") == F.col("a")).select("node", F.col("component").alias("before"), F.least("component", "heard").alias("via"))
        top = labels.select(F.col("node").alias("via"), "component")
        after = stored(lower.join(top, "via").select("node", F.least("via", "component").alias("component"), "before"), "labels")
        settled = after.where("component <> before").isEmpty()
        labels = after.select("node", "component")
        if settled:
            return labels
