"""Distributed connected components for graphs too large to fit in a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabkiln.llm.frames import build_sized_lookup
from tabkiln.runtime import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its component, given edges (a, b) between numeric ids.

    Root nodes have no output row. Edges are directed from the larger id to the smaller, and a node's parent is its
    smallest out-neighbour. Each iteration redirects the parent edge to the grandparent and moves the node's other
    edges to its parent. Path lengths roughly halve per iteration until every component is a star (Liu and Tarjan,
    2019). The edge count never grows, and adjacency lists are never collected.
    """
    links = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root", "TRUE AS moved"
    )
    while True:
        links = materialize(
            links.groupBy("node", "root").agg(F.max("moved").alias("moved"))
        )
        if not links.selectExpr("max(moved)").first()[0]:
            return links.drop("moved")
        min_neighbours = links.groupBy(col("node").alias("key")).agg(
            F.min("root").alias("next")
        )
        parent_lookup = build_sized_lookup(materialize(min_neighbours))
        with_parent = (
            parent_lookup.expecting(links, "node")
            .attach(links, "node")
            .withColumnRenamed("next", "parent")
        )
        with_grandparent = parent_lookup.expecting(links, "root").attach(
            with_parent, "root"
        )
        links = with_grandparent.selectExpr(
            "IF(root = parent, node, root) AS node",
            "IF(root = parent, coalesce(next, root), parent) AS root",
            "root != parent OR next IS NOT NULL AS moved",
        )
