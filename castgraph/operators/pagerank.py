"""Stage four: weighted rank over the edge table, a fixed number of rounds.

Round 0 gives every edge source rank 1.0.  Each round every vertex receives
the sum of rank(u) * weight(u -> v) over its in-edges; every edge source is
present with 0.0 when nothing arrives and a vertex that is only a target is
present from round 1 on.  There is no damping by default and no teleport,
so the rank of vertices without out-edges is lost.

The edges never move between rounds.  When the vertex count is proven small
the vertices are numbered, the edges packed into arrays of these numbers, and
the ranks broadcast to them as one array.  Otherwise the edges are written
once in buckets by source beside the saved rounds, and only the state is
shuffled.  A run that is taken up again finds them there.  A source holding more
than a partition's share of the edges is salted, so its edges are spread over
several buckets.  The contributions are summed with partial aggregation, so a
vertex with a huge in-degree does not make one task do the work.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.functions.joins import (ROUND_BROADCAST_MAX_ROWS, hot_keys, join_columns, salted_edges, salted_state,
                                       salts_in_use)
from castgraph.functions.ordering import with_positions
from castgraph.sources.bucketed import open_bucketed, write_bucketed
from castgraph.sources.rounds import RoundStore

ROUNDS = 20
DAMPING = 0.85


def vertices_of(edges: DataFrame) -> DataFrame:
    """name: every vertex on either side of an edge."""
    return (edges.select(F.col("src").alias("name"))
            .union(edges.select(F.col("dst").alias("name"))).distinct())


def initial_ranks(edges: DataFrame) -> DataFrame:
    """iteration 0: every distinct edge source at rank 1.0."""
    return edges.select(F.col("src").alias("name")).distinct().withColumn("rank", F.lit(1.0))


def prepare_edges(edges: DataFrame, small: bool, key: str, other: str, store: RoundStore) -> tuple[DataFrame, dict]:
    """(edges, hot keys) for the rounds.

    Edges with few vertices are cached and the state is broadcast to them.  They are first
    partitioned by other, by which each round groups them, so that no round shuffles them;
    if one vertex has more than a partition's share of them, they stay where they are.
    Edges with many vertices are bucketed by the join columns once for each store, hot keys salted.
    """
    spark = edges.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if small:
        return (edges if hot_keys(edges, other, partitions) else edges.repartition(partitions, other)).cache(), {}
    folder = posixpath.join(store.root, "edges")
    placed = open_bucketed(spark, folder)
    if placed is None:
        hot = hot_keys(edges, key, partitions)
        placed = write_bucketed(salted_edges(edges, key, other, hot), folder, partitions, join_columns(key, hot))
    return placed, salts_in_use(placed, key)


def state_join(edges: DataFrame, key: str, state: DataFrame, small: bool, hot: dict) -> DataFrame:
    """edges joined with the state row of edges[key]: broadcast, or on the join columns.

    A large state is merged by a hint: its compressed files can look small enough to broadcast.
    """
    if small:
        state = F.broadcast(state)
        return edges.join(state, edges[key] == state["name"])
    state = salted_state(state, "name", hot).hint("merge")
    pairs = zip(join_columns(key, hot), join_columns("name", hot))
    return edges.join(state, [edges[a] == state[b] for a, b in pairs])


def _new_rank(damping: float | None) -> Column:
    """The rank of a vertex from the sum s of what has arrived, null if nothing has."""
    arrived = F.coalesce(F.col("s"), F.lit(0.0))
    return arrived if damping is None else F.lit(1.0 - damping) + F.lit(damping) * arrived


def rank_step(edges: DataFrame, ranks: DataFrame, vertices: DataFrame, small: bool,
              damping: float | None = None, hot: dict | None = None) -> DataFrame:
    """One round: name, rank from the previous round's ranks."""
    contrib = (state_join(edges, "src", ranks, small, hot or {})
               .groupBy("dst").agg(F.sum(F.col("rank") * F.col("weight")).alias("s")))
    contrib = F.broadcast(contrib) if small else contrib.hint("merge")
    return (vertices.join(contrib, vertices["name"] == contrib["dst"], "left")
            .select("name", _new_rank(damping).alias("rank")))


# Packed rows of edges that are added up at once.
PACKS_AT_ONCE = 64


def packed_edges(edges: DataFrame, numbers: DataFrame) -> DataFrame:
    """src, dst, weight: the edges as arrays of many, with the numbers (pos) of their ends.

    Every row has the edges of one Arrow batch, as bytes.  They stay in the task that read them.
    """
    ends = [F.broadcast(numbers.select(F.col("name").alias(end), F.col("pos").cast("int").alias(f"{end}_pos")))
            for end in ("src", "dst")]
    numbered = (edges.where("weight is not null").join(ends[0], "src").join(ends[1], "dst")
                .select("src_pos", "dst_pos", "weight"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([column.to_numpy(zero_copy_only=False).tobytes()], pa.binary()) for column in batch.columns],
                names=["src", "dst", "weight"])

    return numbered.mapInArrow(pack, "src binary, dst binary, weight binary")


def packed_rank_step(packed: DataFrame, ranks: DataFrame, numbers: DataFrame, vertices: int,
                     damping: float | None = None) -> DataFrame:
    """rank_step over packed edges, for a small number of vertices, numbered from 1."""
    known = ranks.join(F.broadcast(numbers), "name").groupBy("pos").agg(
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("rank")).toArrow()
    values = np.zeros(vertices + 1)
    values[known["pos"].to_numpy()] = known["rank"].to_numpy()
    sent = packed.sparkSession.sparkContext.broadcast(values)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, reached = np.zeros(vertices + 1), False
        for batch in batches:
            for begin in range(0, len(batch), PACKS_AT_ONCE):
                src, dst, weight = (np.frombuffer(b"".join(column.slice(begin, PACKS_AT_ONCE).to_pylist()), kind)
                                    for column, kind in zip(batch.columns, (np.int32, np.int32, np.float64)))
                sums += np.bincount(dst, sent.value[src] * weight, vertices + 1)
                reached = True
        if reached:
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums[at])], names=["pos", "s"])

    arrived = packed.mapInArrow(add, "pos bigint, s double").groupBy("pos").agg(F.sum("s").alias("s"))
    return numbers.join(F.broadcast(arrived), "pos", "left").select("name", _new_rank(damping).alias("rank"))


def pagerank(edges: DataFrame, rounds: int = ROUNDS, damping: float | None = None,
             store: RoundStore | None = None, vertex_bound: int | None = None,
             start: DataFrame | None = None, start_round: int = 0) -> DataFrame:
    """name, rank after the given round; every round is kept in the store.

    edges: src, dst, weight, read from a written table.  start / start_round
    resume a saved state instead of beginning at round 0 given by the caller; without
    them the rounds go on from the last complete one in the store, if it has any.
    """
    spark = edges.sparkSession
    store = store or RoundStore(spark, job="rank")
    small = vertex_bound is not None and vertex_bound <= ROUND_BROADCAST_MAX_ROWS
    e, hot = edges.select("src", "dst", "weight"), {}
    if small:
        vertices = with_positions(vertices_of(e), ["name"]).cache()
        count = vertices.count()
        packed = packed_edges(e, vertices).cache()
    else:
        e, hot = prepare_edges(e, small, "src", "dst", store)
        vertices = vertices_of(e).cache()
    saved = store.last_round(rounds)
    if start is not None:
        state = store.save(start.select("name", "rank"), start_round)
    elif saved is not None:
        state, start_round = store.load(saved), saved
    else:
        state, start_round = store.save(initial_ranks(e), 0), 0
    for t in range(start_round + 1, rounds + 1):
        state = store.save(packed_rank_step(packed, state, vertices, count, damping) if small
                           else rank_step(e, state, vertices, small, damping, hot), t)
    (packed if small else e).unpersist()
    vertices.unpersist()
    return state


def ranking(ranks: DataFrame, decimals: int | None = 6) -> DataFrame:
    """pos, name, rank: by rank descending, then name.

    Ranks equal in so many decimals count as ties; None compares them in full.
    """
    rank = F.col("rank") if decimals is None else F.round("rank", decimals)
    order = [rank.desc(), F.col("name").asc()]
    return with_positions(ranks.select("name", "rank"), order).select("pos", "name", "rank")


def rank_mass(history: DataFrame) -> DataFrame:
    """iteration, names, total: rows and summed rank of every saved round."""
    return history.groupBy("iteration").agg(F.count("*").alias("names"),
                                            F.sum("rank").alias("total"))


def rank_changes(history: DataFrame) -> DataFrame:
    """iteration, l1_change, max_change: how far each round moved the ranks.

    A name missing from one of the two rounds counts with rank 0 there.
    """
    prev = history.select((F.col("iteration") + 1).alias("iteration"), "name",
                          F.col("rank").alias("before"))
    now = history.select("iteration", "name", F.col("rank").alias("after"))
    rounds = history.select("iteration").distinct().where(F.col("iteration") >= 1)
    both = (now.join(prev, ["iteration", "name"], "full")
            .join(F.broadcast(rounds), "iteration", "left_semi"))
    diff = F.abs(F.coalesce(F.col("after"), F.lit(0.0)) - F.coalesce(F.col("before"), F.lit(0.0)))
    return (both.groupBy(F.col("iteration").cast("int").alias("iteration"))
            .agg(F.sum(diff).alias("l1_change"), F.max(diff).alias("max_change")))
