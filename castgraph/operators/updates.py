"""Bringing saved rounds up to date after the graph has changed.

A rank in round t depends on the links into a name and on the ranks of round t - 1 at
their other ends; a label depends on the name's own links and its neighbours' labels.
So only names next to something that changed are computed again: next to a name with
changed links, or to one whose state of the round before is not the saved one.  All other
names keep what the old run saved for that round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.functions.joins import BROADCAST_MAX_ROWS
from castgraph.operators import labels as lp, pagerank as pr
from castgraph.sources.rounds import RoundStore, materialize


def changed_sources(old_edges: DataFrame, new_edges: DataFrame) -> DataFrame:
    """name: sources whose links or weights are not the same in both graphs."""
    def links(edges: DataFrame, side: str) -> DataFrame:
        link = F.xxhash64("dst", "w5")
        return edges.groupBy(F.col("src").alias("name")).agg(
            F.struct(F.count("*"), F.bit_xor(link), F.bit_xor(F.xxhash64(link))).alias(side))

    both = links(old_edges, "old").join(links(new_edges, "new"), "name", "full")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("name")


def _update(old: RoundStore, new: RoundStore, first: DataFrame, rounds: int, vertices: DataFrame,
            changed: DataFrame, next_to: Callable[[DataFrame], DataFrame],
            step: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """iteration, computed: how many names each round computed; the up-to-date rounds are saved in new.

    next_to gives the names that depend on the given ones, step the new state of the
    given names from that of the round before.
    """
    everything = vertices.count()
    state, again, report = new.save(first, 0), None, [(0, 0)]
    column = state.columns[1]
    for t in range(1, rounds + 1):
        if report[-1][1] < everything:  # once every name is reached, there is nothing left to look for
            saved = old.load(t - 1).select("name", F.col(column).alias("saved"))
            moved = state.join(saved, "name", "left").where(~F.col("saved").eqNullSafe(F.col(column))).select("name")
            unknown = vertices.join(old.load(t), "name", "left_anti")
            again = materialize(next_to(moved.union(changed)).union(unknown).distinct()
                                .join(vertices, "name", "left_semi"), "names_to_compute")
            report.append((t, again.count()))
        else:
            report.append((t, everything))
        fresh = step(again, state)
        if report[-1][1] < everything:
            fresh = fresh.unionByName(old.load(t).join(again, "name", "left_anti").join(vertices, "name", "left_semi"))
        state = new.save(fresh, t)
    return first.sparkSession.createDataFrame(report, "iteration int, computed bigint")


def update_ranks(old_edges: DataFrame, edges: DataFrame, old: RoundStore, new: RoundStore,
                 rounds: int = pr.ROUNDS) -> DataFrame:
    """Save the rank rounds of edges in new, given the rounds of old_edges; returns how much each round computed."""
    vertices = materialize(pr.vertices_of(edges), "vertices")
    small = vertices.count() <= BROADCAST_MAX_ROWS
    links = old_edges.select("src", "dst").union(edges.select("src", "dst"))

    def next_to(names: DataFrame) -> DataFrame:
        return links.join(names, links["src"] == names["name"], "left_semi").select(F.col("dst").alias("name"))

    def step(names: DataFrame, ranks: DataFrame) -> DataFrame:
        into = edges.join(names, edges["dst"] == names["name"], "left_semi")
        return pr.rank_step(into, ranks, names, small)

    return _update(old, new, pr.initial_ranks(edges), rounds, vertices, changed_sources(old_edges, edges), next_to, step)


def update_labels(old_edges: DataFrame, edges: DataFrame, old: RoundStore, new: RoundStore,
                  rounds: int = lp.ROUNDS) -> DataFrame:
    """Save the label rounds of edges in new, given the rounds of old_edges; returns how much each round computed."""
    vertices = materialize(pr.vertices_of(edges), "vertices")
    small = vertices.count() <= BROADCAST_MAX_ROWS
    changed = materialize(changed_sources(old_edges, edges), "changed_sources")

    def next_to(names: DataFrame) -> DataFrame:
        return (edges.join(names, edges["dst"] == names["name"], "left_semi").select(F.col("src").alias("name"))
                .union(changed))

    def step(names: DataFrame, labels: DataFrame) -> DataFrame:
        own = edges.join(names, edges["src"] == names["name"], "left_semi")
        best = lp.best_labels(lp.label_votes(own, labels, small))
        return (names.join(labels, "name").join(best, F.col("name") == F.col("src"), "left")
                .select("name", F.coalesce("new_label", "label").alias("label")))

    return _update(old, new, lp.initial_labels(edges), rounds, vertices, changed, next_to, step)
