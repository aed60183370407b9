"""Connected components of a large graph by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.sources.rounds import materialize


def _smallest(edges: DataFrame) -> DataFrame:
    """Per node the smallest of itself and its neighbours in edges(node, other).

    Written before it is joined with the edges: only a join of two shuffled tables is
    split where one node has a large share of the edges.
    """
    return materialize(edges.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("root")), "roots")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("other"), F.col("node")))
    return (both.join(_smallest(both), "node").where("other > node")
            .select(F.col("other").alias("node"), F.col("root").alias("other")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    roots = _smallest(down)
    moved = down.join(roots, "node").select(F.col("other").alias("node"), F.col("root").alias("other"))
    return moved.union(roots.select("node", F.col("root").alias("other")))


def component_roots(links: DataFrame) -> DataFrame:
    """node, root: for every node of links(node, other) that reaches a smaller one, the smallest.

    Each round shortens every path to the root; the rounds end when the edges
    no longer change.  A round is written to shared storage, so its lineage is
    one table.
    """
    edges, before = materialize(links.where("node <> other").distinct(), "links"), None
    while True:
        mark = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node", "other")).alias("h")).first()
        if mark["n"] == 0 or mark == before:
            return edges.select("node", F.col("other").alias("root"))
        before = mark
        turned = _small_star(_large_star(edges)).where("node <> other").distinct()
        edges = materialize(turned, "links")


def connected_names(edges: DataFrame) -> DataFrame:
    """name, part, size: the smallest name each name is linked to over any chain of edges(src, dst).

    Direction and repeats of an edge do not matter; a name linked only to itself is a part of its own.
    """
    names = edges.select(F.explode(F.array("src", "dst")).alias("name")).distinct()
    roots = component_roots(edges.select(F.col("src").alias("node"), F.col("dst").alias("other")))
    placed = names.join(roots, F.col("name") == F.col("node"), "left").select(
        "name", F.coalesce("root", "name").alias("part"))
    sizes = placed.groupBy("part").agg(F.count("*").alias("size"))
    return placed.join(sizes, "part").select("name", "part", "size")
