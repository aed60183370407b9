"""How closely a name's neighbours are linked to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.sources.rounds import materialize


def name_clustering(edges: DataFrame) -> DataFrame:
    """name, degree, triangles, clustering of every name with a link to another one.

    edges has src and dst; direction and repeats do not matter.  clustering is the share of
    the pairs of neighbours that are linked.  Every link is kept at its end with fewer
    links, so even a name that all others are linked to has only few of them there, and
    the pairs that are looked up stay few: a triangle is found once, at its smallest end.
    """
    links = edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    links = materialize(links, "links")
    degrees = materialize(links.select(F.explode(F.array("a", "b")).alias("name")).groupBy("name").agg(
        F.count("*").alias("degree")), "degrees")

    def ranked(side: str):
        return degrees.select(F.col("name").alias(side), F.struct("degree", "name").alias(f"{side}_rank"))

    placed = links.join(ranked("a"), "a").join(ranked("b"), "b")
    low, high = F.least("a_rank", "b_rank"), F.greatest("a_rank", "b_rank")
    up = materialize(placed.select(low.alias("low"), high.alias("high")), "ordered_links")
    ends = up.groupBy("low").agg(F.array_sort(F.collect_list("high")).alias("ends"))
    pairs = ends.select(F.col("low.name").alias("x"), "ends", F.posexplode("ends").alias("i", "y"))
    later = F.slice("ends", F.col("i") + 2, F.size("ends"))
    open_pairs = pairs.select("x", F.col("y.name").alias("y"), F.explode(later).alias("z")).select("x", "y", F.col("z.name").alias("z"))
    closed = open_pairs.join(up.select(F.col("low.name").alias("y"), F.col("high.name").alias("z")), ["y", "z"])
    counts = closed.select(F.explode(F.array("x", "y", "z")).alias("name")).groupBy("name").agg(F.count("*").alias("triangles"))
    found = F.coalesce("triangles", F.lit(0))
    possible = F.col("degree") * (F.col("degree") - 1) / 2
    return degrees.join(counts, "name", "left").select(
        "name", "degree", found.alias("triangles"), F.when(F.col("degree") > 1, found / possible).otherwise(0.0).alias("clustering"))
