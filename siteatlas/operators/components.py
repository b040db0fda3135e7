"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from siteatlas.session import stored_once


def _to_roots(hooks: DataFrame) -> DataFrame:
    """Let every ``node`` of ``hooks`` point to the end of its chain; each pass doubles the step."""
    while True:
        onward = hooks.select(F.col("node").alias("component"), F.col("component").alias("next"))
        if hooks.join(onward, "component", "left_semi").isEmpty():
            return hooks
        hooks = stored_once(hooks.join(onward, "component", "left").select(
            "node", F.coalesce("next", "component").alias("component")), "hooks")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``: numbers or text) can reach.

    Every node with a smaller neighbour joins the smallest one; chains are
    followed to their end, and links between the merged nodes go on to the next
    pass. Each node joins another once, so the tables only shrink. Returns
    ``node`` and ``component`` for nodes with a link to another node.
    """
    links, found = links.where("a != b"), None
    while not links.isEmpty():
        hooks = links.groupBy(F.greatest("a", "b").alias("node")).agg(F.min(F.least("a", "b")).alias("component"))
        hooks = _to_roots(stored_once(hooks, "hooks"))
        for end in ("a", "b"):
            root = hooks.select(F.col("node").alias(end), F.col("component").alias("root"))
            links = links.join(root, end, "left").withColumn(end, F.coalesce("root", end)).drop("root")
        links = stored_once(links.where("a != b"), "links")
        if found:
            root = hooks.select(F.col("node").alias("component"), F.col("component").alias("root"))
            hooks = found.join(root, "component", "left").select(
                "node", F.coalesce("root", "component").alias("component")).union(hooks)
        found = hooks
    if found is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.union(found.select(F.col("component").alias("node"), "component").distinct())
