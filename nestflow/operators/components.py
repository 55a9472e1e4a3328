"""Connected components of a large graph, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nestflow.sources.written import save


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has ``a`` and ``b`` (any order, repeats allowed); returns ``node`` and ``component``.
    Each pass takes the smallest label among a node's neighbours and then that label's own label,
    which halves the distance left, so long chains end after few passes. Only minima are gathered,
    so a node with very many links is combined before it is shuffled.
    """
    edges = save(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct(), "links")
    labels = save(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = (edges.join(labels, edges.b == labels.node)
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("nearest")))
        passed = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "nearest").alias("label"))
        own = labels.select(F.col("node").alias("label"), F.col("component").alias("further"))
        passed = save(passed.join(own, "label").select("node", "old", F.least("label", "further").alias("component")), "labels")
        labels = passed.select("node", "component")
        if passed.where("old <> component").isEmpty():
            return labels
