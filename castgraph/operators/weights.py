"""Stage three: pair counts into weighted directed edges and adjacency rows.

A weight is the share of the source's total count, rounded half up to five
decimals and carried exactly as an integer number of 1e-5 units (``w5``).
The per-source totals are computed with partial aggregation.  When the
number of vertices is proven small they are broadcast back to the edges, so
the edge table is not shuffled again; otherwise they are joined back with a
shuffle join, which adaptive execution splits when one source is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.functions.joins import BROADCAST_MAX_ROWS
from castgraph.functions.ordering import in_segments
from castgraph.functions.text import half_up_w5
from castgraph.sources.rounds import materialize


def resum(pairs: DataFrame) -> DataFrame:
    """src, dst, cnt with repeated rows of a pair added up."""
    return pairs.groupBy("src", "dst").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def edge_weights(pairs: DataFrame, vertex_bound: int | None = None) -> DataFrame:
    """src, dst, cnt, w5, weight: one row per pair, pairs already summed.

    Sources whose total is 0 give no rows; rows with w5 = 0 are kept.
    """
    totals = pairs.groupBy("src").agg(F.sum("cnt").alias("total"))
    if vertex_bound is not None and vertex_bound <= BROADCAST_MAX_ROWS:
        with_total = pairs.join(F.broadcast(totals), "src")
    else:
        # The totals are written first, so that the join is one of two shuffled
        # tables: adaptive execution then splits a source that holds a large
        # share of all edges over several tasks.
        with_total = pairs.join(materialize(totals, "source_totals"), "src")
    w5 = half_up_w5(F.col("cnt"), F.col("total"))
    return (with_total.where(F.col("total") > 0)
            .select("src", "dst", "cnt", w5.alias("w5"))
            .withColumn("weight", F.col("w5") / F.lit(100000.0)))


def adjacency(edges: DataFrame) -> DataFrame:
    """src, neighbors (dst, weight ascending by dst bytes), degree."""
    grouped = edges.groupBy("src").agg(
        F.array_sort(F.collect_list(F.struct("dst", "weight"))).alias("neighbors"))
    return grouped.select("src", "neighbors", F.size("neighbors").cast("bigint").alias("degree"))


def adjacency_segments(edges: DataFrame, most_neighbors: int = 10_000) -> DataFrame:
    """src, segment, neighbors: like adjacency(), but a source with many neighbours has several rows."""
    links = edges.select("src", F.struct("dst", "weight").alias("neighbor"))
    return in_segments(links, "src", "neighbor", most_neighbors).withColumnRenamed("items", "neighbors")


def weight_sums(edges: DataFrame) -> DataFrame:
    """src, degree, w5_sum, off, ok: how far a source's rounded weights sum from one."""
    sums = edges.groupBy("src").agg(F.count("*").alias("degree"), F.sum("w5").alias("w5_sum"))
    off = F.col("w5_sum") - F.lit(100000)
    return sums.select("src", "degree", F.col("w5_sum").cast("bigint"), off.cast("bigint").alias("off"),
                       (F.abs(off) <= F.col("degree") / F.lit(2.0)).alias("ok"))


def vertex_degrees(edges: DataFrame) -> DataFrame:
    """name, degree, total, max_cnt over the vertex's out-edges (one row per pair)."""
    return edges.groupBy(F.col("src").alias("name")).agg(
        F.count("*").alias("degree"), F.sum("cnt").cast("bigint").alias("total"),
        F.max("cnt").cast("bigint").alias("max_cnt"))
