"""Stage five: synchronous weighted label propagation and communities.

Round 0 labels every vertex with its own name.  In each round every vertex
with out-edges scores each label by the sum of its own w5 to the neighbours
holding that label in the previous round, and takes the best score, ties to
the smallest label.  Its own label does not vote.  A vertex without
out-edges keeps its label.  All vertices read the same previous round, so
two-vertex groups swap labels every round; this is the intended behaviour.

Scores are exact integer sums of w5, so results do not depend on the order
of summation.  The per-(vertex, label) sums and the arg-max per vertex are
both partially aggregated before their shuffles.  With few vertices there are
none: the edges lie partitioned by source, and the labels are broadcast to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castgraph.functions.joins import ROUND_BROADCAST_MAX_ROWS
from castgraph.functions.ordering import in_segments
from castgraph.operators.pagerank import prepare_edges, state_join, vertices_of
from castgraph.sources.rounds import RoundStore

ROUNDS = 10


def initial_labels(edges: DataFrame) -> DataFrame:
    """name, label = name for every vertex on either side of an edge."""
    return vertices_of(edges).withColumn("label", F.col("name"))


def label_votes(edges: DataFrame, labels: DataFrame, small: bool = True,
                hot: dict | None = None) -> DataFrame:
    """name, label, score: for each source, the w5 sum behind each neighbour label."""
    joined = state_join(edges, "dst", labels, small, hot or {})
    return (joined.groupBy(edges["src"].alias("name"), F.col("label"))
            .agg(F.sum("w5").cast("bigint").alias("score")))


def best_labels(votes: DataFrame) -> DataFrame:
    """src, new_label: the label with the largest score, ties to the smallest label."""
    best = votes.groupBy("name").agg(
        F.min(F.struct((-F.col("score")).alias("neg"), F.col("label"))).alias("b"))
    return best.select(F.col("name").alias("src"), F.col("b.label").alias("new_label"))


def label_step(edges: DataFrame, labels: DataFrame, small: bool = True,
               hot: dict | None = None) -> DataFrame:
    """One synchronous round: name, label."""
    best = best_labels(label_votes(edges, labels, small, hot))
    best = F.broadcast(best) if small else best.hint("merge")
    return (labels.join(best, labels["name"] == best["src"], "left")
            .select("name", F.coalesce(F.col("new_label"), F.col("label")).alias("label")))


def label_propagation(edges: DataFrame, rounds: int = ROUNDS, store: RoundStore | None = None,
                      vertex_bound: int | None = None, start: DataFrame | None = None,
                      start_round: int = 0) -> DataFrame:
    """name, label after the given round; every round is kept in the store.

    edges: src, dst, w5, read from a written table.  start / start_round
    resume a saved state given by the caller; without
    them the rounds go on from the last complete one in the store, if it has any.
    """
    spark = edges.sparkSession
    store = store or RoundStore(spark, job="label")
    small = vertex_bound is not None and vertex_bound <= ROUND_BROADCAST_MAX_ROWS
    e, hot = prepare_edges(edges.select("src", "dst", "w5"), small, "dst", "src", store)
    saved = store.last_round(rounds)
    if start is not None:
        state = store.save(start.select("name", "label"), start_round)
    elif saved is not None:
        state, start_round = store.load(saved), saved
    else:
        state, start_round = store.save(initial_labels(e), 0), 0
    for t in range(start_round + 1, rounds + 1):
        state = store.save(label_step(e, state, small, hot), t)
    e.unpersist()
    return state


def communities(labels: DataFrame) -> DataFrame:
    """label, size, members: names of each final label, ascending, comma-joined.

    Numeric names are sorted as numbers before they are printed.
    """
    grouped = labels.groupBy("label").agg(F.count("*").alias("size"),
                                          F.array_sort(F.collect_list("name")).alias("m"))
    members = F.array_join(F.transform("m", lambda x: x.cast("string")), ",")
    return grouped.select("label", "size", members.alias("members"))


def community_segments(labels: DataFrame, most_members: int = 10_000) -> DataFrame:
    """label, segment, members: communities of any size, at most most_members names in a row.

    The members of a community's segments, joined by commas in their order, are those of communities().
    """
    parts = in_segments(labels, "label", "name", most_members)
    return parts.select("label", "segment", F.array_join(F.transform("items", lambda x: x.cast("string")), ",").alias("members"))


def label_flips(history: DataFrame, last: int = ROUNDS) -> DataFrame:
    """name, label_9, label_10, back: vertices whose label changes in the last round."""
    h = history.where(F.col("iteration").isin(last - 2, last - 1, last))
    wide = h.groupBy("name").agg(
        *[F.max(F.when(F.col("iteration") == it, F.col("label"))).alias(f"l{k}")
          for k, it in enumerate((last - 2, last - 1, last))])
    return (wide.where(F.col("l1") != F.col("l2"))
            .select("name", F.col("l1").alias(f"label_{last - 1}"), F.col("l2").alias(f"label_{last}"),
                    (F.col("l0") == F.col("l2")).alias("back")))


def label_changes(history: DataFrame) -> DataFrame:
    """iteration, changed, back, labels for every round after the first state.

    changed counts the names with another label than a round before, back those of
    them that return to the label of two rounds before, labels the different labels.
    """
    rounds = Window.partitionBy("name").orderBy("iteration")
    steps = history.select("iteration", "label", F.lag("label").over(rounds).alias("before"),
                           F.lag("label", 2).over(rounds).alias("earlier"))
    changed = F.col("label") != F.col("before")
    return steps.where("iteration > 0").groupBy("iteration").agg(
        F.count_if(changed).alias("changed"), F.count_if(changed & (F.col("label") == F.col("earlier"))).alias("back"),
        F.countDistinct("label").alias("labels"))


def community_sizes(comms: DataFrame) -> DataFrame:
    """size, communities, names: how many communities have each size."""
    return comms.groupBy("size").agg(F.count("*").alias("communities")).select(
        "size", "communities", (F.col("size") * F.col("communities")).alias("names"))


def community_graph(edges: DataFrame, labels: DataFrame, small: bool = True) -> DataFrame:
    """src_label, dst_label, edges, cnt: the graph of communities.

    Every edge is mapped to the final labels of its two ends; edges inside
    one community are kept as a loop (src_label = dst_label), so each
    community's inner weight stands beside its links to the others.
    """
    state = F.broadcast(labels) if small else labels
    src = state.select(F.col("name").alias("src"), F.col("label").alias("src_label"))
    dst = state.select(F.col("name").alias("dst"), F.col("label").alias("dst_label"))
    return (edges.join(src, "src").join(dst, "dst")
            .groupBy("src_label", "dst_label")
            .agg(F.count("*").alias("edges"), F.sum("cnt").cast("bigint").alias("cnt")))
