"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from glidepath.llm.corpus import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the smallest node reachable.

    Each round points every node to its smallest neighbour, follows the pointers twice more, and
    contracts the graph to the nodes pointed at, until no edge is left. Nodes are aggregated before
    they are shuffled, so a node with many edges is no single task's work.
    """
    edges = stored(edges.filter(F.col("a") != F.col("b")).distinct(), "component-edges")
    both = edges.select("a", "b").union(edges.select("b", "a"))
    labels = None
    while True:
        parents = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("parent")).withColumnRenamed("a", "node")
        for _ in range(2):
            up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
            parents = parents.join(up, "parent").select("node", F.col("above").alias("parent"))
        parents = stored(parents, "component-parents")
        if labels is None:
            labels = parents.withColumnRenamed("parent", "root")
        else:
            up = parents.select(F.col("node").alias("root"), "parent")
            labels = labels.join(up, "root", "left").select("node", F.coalesce("parent", "root").alias("root"))
        to = lambda end: parents.select(F.col("node").alias(end), F.col("parent").alias(f"to_{end}"))
        moved = edges.join(to("a"), "a").join(to("b"), "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        edges = stored(moved.filter(F.col("a") != F.col("b")).distinct(), "component-edges")
        if edges.isEmpty():
            return stored(labels, "components")
        both = edges.select("a", "b").union(edges.select("b", "a"))
