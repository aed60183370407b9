"""Broadcast only what is proven small; salt what is hot.

A side is broadcast when its row count, measured on the table itself, is at
most a bound; otherwise the join stays a shuffle join, which adaptive query
execution can still turn into a broadcast, or split when a key is skewed.

Iterative jobs keep their edge table partitioned by the join key across
rounds, where adaptive execution cannot split a skewed partition.  There a
key holding more than a partition's share of the edges is salted: its edges
are spread over several buckets and its state row is copied to each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Row bound for a side table that is broadcast to every task.
BROADCAST_MAX_ROWS = 2_000_000
# Bound for a state that is broadcast anew in every round: each time it goes through the driver.
ROUND_BROADCAST_MAX_ROWS = 100_000


def bounded_broadcast(df: DataFrame, rows: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark df for broadcast when its measured row count allows it."""
    return F.broadcast(df) if rows <= max_rows else df


def sent_each_round(df: DataFrame, rows: int) -> DataFrame:
    """df, of so many rows, for a join that every round makes anew: broadcast if small, else merged."""
    return F.broadcast(df) if rows <= ROUND_BROADCAST_MAX_ROWS else df.hint("merge")


def hot_keys(edges: DataFrame, key: str, partitions: int) -> dict:
    """Keys holding more than a partition's fair share of the edges, each with its number of buckets.

    A bucket holds about one share.  The counts add up to at most the edge
    count, so there are fewer than `partitions` keys: a bounded table.
    """
    total = edges.count()
    share = total / max(partitions, 1)
    heavy = edges.groupBy(key).agg(F.count("*").alias("n")).where(F.col("n") > share)
    return {r[key]: math.ceil(r["n"] / share) for r in heavy.collect()}


def _buckets(key: str, hot: dict) -> Column:
    """The number of buckets of a key: 1 unless it is hot."""
    known = F.create_map(*(F.lit(x) for pair in hot.items() for x in pair))
    return F.coalesce(known[F.col(key)], F.lit(1))


def join_columns(key: str, hot: dict) -> list[str]:
    """What the edges are partitioned by: the key, and the salt only if some key is hot.

    A salt that is always 0 would be dropped from the join by the optimizer,
    and the partitioning by (key, salt) would then not serve it.
    """
    return [key, "salt"] if hot else [key]


def salted_edges(edges: DataFrame, key: str, other: str, hot: dict) -> DataFrame:
    """edges with a salt column if any key is hot: a hot key's rows are spread by a hash of other."""
    if not hot:
        return edges
    return edges.withColumn("salt", F.pmod(F.xxhash64(other), _buckets(key, hot)).cast("int"))


def salts_in_use(edges: DataFrame, key: str) -> dict:
    """The hot keys of edges from salted_edges, each with its number of buckets."""
    if "salt" not in edges.columns:
        return {}
    used = edges.where("salt > 0").groupBy(key).agg(F.max("salt").alias("last"))
    return {r[key]: r["last"] + 1 for r in used.collect()}


def salted_state(state: DataFrame, name: str, hot: dict) -> DataFrame:
    """state with one row per bucket of a hot name, numbered in a salt column, if any name is hot."""
    if not hot:
        return state
    return state.withColumn("salt", F.explode(F.sequence(F.lit(0), _buckets(name, hot) - 1)))
