"""Connected components of a graph held in a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.sources.warehouse import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) can reach: ``node``, ``component``.

    Every round each node takes the smallest label among itself and its neighbours, then the label
    of that label, so the distance covered doubles. The labels are written to the checkpoint
    folder each round. Aggregation comes before every shuffle by node, so a node with very many
    edges is combined in the tasks that hold them.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).filter("a != b").distinct())
    labels = materialize(both.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("component")))
    while True:
        near = both.join(labels.select(F.col("node").alias("b"), "component"), "b").select(F.col("a").alias("node"), "component")
        lowest = near.union(labels).groupBy("node").agg(F.min("component").alias("component"))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        ahead = lowest.join(jump, "component", "left").select("node", F.least("component", "further").alias("component"))
        following = materialize(ahead)
        changed = following.join(labels.withColumnRenamed("component", "was"), "node").filter("component != was")
        if changed.isEmpty():
            return following
        labels = following
