"""Connected components over a bipartite node-hub graph, to a fixed point.

Links are given as ``(node, hub)`` pairs: two nodes are linked when they share a hub (a tenant, a
tax-code prefix, a database endpoint). Keeping the hub instead of emitting every node pair means a
hub shared by ``k`` nodes costs ``k`` rows, not ``k * k``.

Each round moves the smallest label from nodes to hubs and back (two hash aggregations with
map-side combining, so a hub holding a third of all nodes is reduced before it is shuffled; the
joins back to the links meet one row per hub or node). The aggregated side of such a join is spread
over other columns first, and the labels to join with are stored: adaptive execution splits a hot key
only between two plain shuffles. Then every node jumps to its label's own label when that is smaller
(pointer jumping), which cuts the number of rounds from the graph's diameter to about its
logarithm. Labels stay node ids of the same component and only decrease, so the fixed point gives
every node the smallest node of its component.

Rounds repeat until no label changes; every round's labels are checkpointed to the shared
checkpoint folder, which keeps the plan short and lets a lost executor recompute only the last
round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sendwatch.runtime import cut_lineage


def _propagate(links: DataFrame, labels: DataFrame) -> DataFrame:
    hub_min = links.join(labels, "node").groupBy("hub").agg(F.min("label").alias("hub_label"))
    reached = links.join(hub_min.repartition("hub", "hub_label"), "hub").groupBy("node").agg(F.min("hub_label").alias("reached"))
    return labels.join(reached, "node", "left").select(
        "node", F.least(F.col("label"), F.coalesce(F.col("reached"), F.col("label"))).alias("label")
    )


def _jump(labels: DataFrame) -> DataFrame:
    parents = labels.select(F.col("node").alias("label"), F.col("label").alias("parent_label")).repartition("label", "parent_label")
    return labels.join(parents, "label", "left").select(
        "node", F.least(F.col("label"), F.coalesce(F.col("parent_label"), F.col("label"))).alias("label")
    )


def components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node, label)`` with ``label`` the smallest node of the node's component.

    ``nodes`` has a ``node`` column; ``links`` has ``node`` and ``hub`` columns. Nodes without
    links are their own component.
    """
    links = cut_lineage(links.select("node", "hub").distinct())
    labels = cut_lineage(nodes.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        updated = cut_lineage(_jump(cut_lineage(_propagate(links, labels))))
        changed = updated.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        if changed.limit(1).count() == 0:
            return updated
        labels = updated


def with_sizes(labels: DataFrame) -> DataFrame:
    """Adds ``size``: the number of nodes sharing the node's label."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes.repartition("label", "size"), "label")
