"""Positions in a total order without moving all rows into one task.

The rows are range-partitioned and sorted by Spark, checkpointed so that the
partitioning is fixed, and numbered inside each partition; the offset of a
partition is the count of all partitions before it, a table with one row
per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castgraph.session import checkpoint_root
from castgraph.sources.rounds import materialize


def with_positions(df: DataFrame, order, pos_col: str = "pos") -> DataFrame:
    """df with a 1-based BIGINT position in the given total order."""
    checkpoint_root(df.sparkSession)
    ordered = (df.orderBy(*order)
               .withColumn("_pid", F.spark_partition_id())
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    per_part = ordered.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    offsets = per_part.select(
        "_pid", "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"))
    numbered = ordered.join(F.broadcast(offsets), "_pid")
    pos = F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mid") - F.col("_first")) + 1
    return numbered.withColumn(pos_col, pos.cast("bigint")).drop("_pid", "_mid", "_first", "_before")


def in_segments(df: DataFrame, group: str, item: str, size: int) -> DataFrame:
    """group, segment, items: the items of each group in ascending order, at most size in a row.

    Segments count from 0; joined in their order they hold the whole group.  A group of
    any length is never gathered: it is cut by the positions of its items in the order of
    all rows.
    """
    placed = with_positions(df.select(group, item), [group, item], "__pos")
    first = materialize(placed.groupBy(group).agg(F.min("__pos").alias("__first")), "group_starts")
    segment = F.floor((F.col("__pos") - F.col("__first")) / size).cast("bigint")
    return (placed.join(first, group).select(group, segment.alias("segment"), item)
            .groupBy(group, "segment").agg(F.array_sort(F.collect_list(item)).alias("items")))
