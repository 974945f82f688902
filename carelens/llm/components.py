"""Connected components of links between documents, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from carelens.workspace import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a``, ``b``): the smallest node reachable.

    Each round, a node takes the smallest label next to it and then that
    label's own label, so long chains shorten by more than half.
    """
    both = cut_lineage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).filter("a != b").distinct())
    labels = cut_lineage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("_near"))
        lower = labels.join(near, F.col("node") == F.col("a")).select("node", "component", F.least("component", "_near").alias("_lower"))
        ends = labels.select(F.col("node").alias("_lower"), F.col("component").alias("_end"))
        moved = cut_lineage(lower.join(ends, "_lower", "left").select("node", F.least("_lower", "_end").alias("component"), (F.least("_lower", "_end") < F.col("component")).alias("changed")))
        labels = moved.select("node", "component")
        if moved.filter("changed").isEmpty():
            return labels
