"""Stored results corrected after a change equal results computed anew."""

from __future__ import annotations

import posixpath

import pytest

from castgraph.operators import labels as lp, pagerank as pr, updates, weights
from castgraph.plans import changes, novel
from castgraph.sources.rounds import RoundStore, materialize


def test_graph_after_new_batch_equals_a_full_run(spark, sf0001):
    found = {r["name"]: r for r in changes.graph_after_new_batch(spark, sf0001).collect()}
    whole = {r["name"]: r for r in novel.character_graph_run(spark, sf0001).collect()}
    assert found.keys() == whole.keys() and any(r["old_rank"] is None or r["old_rank"] != r["rank"] for r in found.values())
    for name, r in whole.items():
        assert found[name]["label"] == r["label"] and found[name]["rank"] == pytest.approx(r["rank"], abs=1e-9)


def edges_of(spark, counts):
    rows = [(a, b, n) for a, b, n in counts] + [(b, a, n) for a, b, n in counts]
    return materialize(weights.edge_weights(spark.createDataFrame(rows, "src string, dst string, cnt bigint")), "edges")


def test_only_names_near_a_change_are_computed(spark):
    # Two chains; the second one gets another link, and loses one.
    chain = [(f"a{i}", f"a{i + 1}", i + 1) for i in range(9)]
    old = edges_of(spark, [*chain, ("b0", "b1", 2), ("b1", "b2", 1), ("b2", "b3", 1)])
    new = edges_of(spark, [*chain, ("b0", "b1", 2), ("b1", "b2", 1), ("b0", "c", 5)])
    for run, update, edge_rounds in ((pr.pagerank, updates.update_ranks, 3), (lp.label_propagation, updates.update_labels, 3)):
        saved, fresh, mended = RoundStore(spark), RoundStore(spark), RoundStore(spark)
        run(old, rounds=edge_rounds, store=saved)
        run(new, rounds=edge_rounds, store=fresh)
        report = update(old, new, saved, mended, rounds=edge_rounds).collect()
        for t in range(edge_rounds + 1):
            assert sorted(map(tuple, mended.load(t).collect())) == [
                (n, pytest.approx(s) if isinstance(s, float) else s) for n, s in sorted(map(tuple, fresh.load(t).collect()))]
        assert all(r["computed"] <= 4 for r in report)
        same = update(new, new, fresh, RoundStore(spark), rounds=edge_rounds).collect()
        assert all(r["computed"] == 0 for r in same)
