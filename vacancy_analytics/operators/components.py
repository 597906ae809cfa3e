"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancy_analytics.session import staged


def _star(links: DataFrame) -> DataFrame:
    """Each link with ``least``, the least node that its first end touches (itself included)."""
    least = links.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("least"))
    return links.join(least, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)``: every node of ``edges`` (``src``, ``dst``) with the least node it can reach.

    Rounds alternate two steps until nothing changes.  The first hangs all
    greater neighbours of a node on the least node it touches; the second does
    the same with its lesser neighbours.  Both keep the components as they
    are, and together they flatten long chains in a number of rounds that
    grows with the logarithm of their length.  A hub's links are only joined
    with one minimum each, so they can be split over many tasks.

    Each round's links are written to the shared work folder, which keeps the
    plan short and lets a lost executor repeat one round only.  Edges with a
    null end are ignored; an edge from a node to itself only adds the node.
    """
    edges = staged(edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL"), "component-edges")
    links = edges.where("src <> dst").select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near"))
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
        large = _star(both).where("near > node").select(F.col("near").alias("node"), F.col("least").alias("near")).distinct()
        starred = _star(large)
        small = (
            starred.select("node", F.col("least").alias("near"))
            .unionByName(starred.where("near > least").select(F.col("near").alias("node"), F.col("least").alias("near")))
            .distinct()
        )
        links = staged(small, "component-links")
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "near"))).first()
        if state == seen:
            break
        seen = state
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    roots = links.select("node", F.col("near").alias("root"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("component"))
