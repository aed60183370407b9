"""Rank and label rounds with a hub vertex: the salted shuffle path equals the broadcast path."""

from __future__ import annotations

import pytest

from castgraph.functions.joins import ROUND_BROADCAST_MAX_ROWS, hot_keys, sent_each_round
from castgraph.functions.ordering import with_positions
from castgraph.operators import labels as lp, pagerank as pr, weights
from castgraph.sources.bucketed import open_bucketed, write_bucketed
from castgraph.sources.rounds import RoundStore, materialize


def hub_edges(spark):
    # A made-up graph: one hub shares lines with 60 names, and a few chains.
    pairs = [("H", f"n{i:02d}", 1 + i % 4) for i in range(60)]
    pairs += [(f"n{i:02d}", f"n{i + 1:02d}", 2) for i in range(0, 58, 3)]
    pairs += [("x", "y", 5)]
    both = pairs + [(b, a, c) for a, b, c in pairs]
    df = spark.createDataFrame(both, "src STRING, dst STRING, cnt BIGINT")
    return materialize(weights.edge_weights(df), "hub-edges")


def test_hub_is_hot(spark):
    edges = hub_edges(spark)
    assert "H" in hot_keys(edges, "src", 8)
    assert "x" not in hot_keys(edges, "src", 8)
    # The hub has more than a third of the edges, so it gets its share of 80 partitions.
    assert hot_keys(edges, "src", 80)["H"] >= 80 // 3


@pytest.mark.parametrize("hub", [True, False])
def test_edges_stay_in_place(spark, hub):
    """The edges are joined in the partitions they lie in, also by a later session."""
    edges = hub_edges(spark).select("src", "dst", "weight")
    if not hub:
        edges = materialize(spark.range(80).selectExpr(
            "concat('n', id) src", "concat('n', (id + 1) % 80) dst", "1.0D weight"), "ring")
        partitions = spark.conf.get("spark.sql.shuffle.partitions")
        assert not hot_keys(edges, "src", int(partitions))
    store = RoundStore(spark)
    pr.prepare_edges(edges, False, "src", "dst", store)
    for session in (spark, spark.newSession()):
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set("spark.sql.shuffle.partitions", "8")
        nothing = session.createDataFrame([], edges.schema)  # the saved edges are used
        placed, hot = pr.prepare_edges(nothing, False, "src", "dst", store)
        assert bool(hot) == hub
        state = materialize(pr.initial_ranks(placed), "ranks")
        joined = pr.state_join(placed, "src", state, False, hot)
        plan = joined._jdf.queryExecution().executedPlan().toString()
        session.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        assert "Exchange" not in plan[:plan.index("Bucketed: true")], plan
        assert joined.count() == edges.count()


def test_an_unfinished_table_is_not_opened(spark):
    root = RoundStore(spark).root
    assert open_bucketed(spark, root) is None
    rows = spark.createDataFrame([("a'b", 1), (None, 2)], "`odd name` string, n int")
    assert sorted(r["n"] for r in write_bucketed(rows, root, 2, ["odd name"]).collect()) == [1, 2]
    # What a writer leaves that is stopped.
    (spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .parquet(f"{root}/note=1"))
    assert open_bucketed(spark, root).count() == 2


def test_salted_rank_equals_broadcast_rank(spark):
    edges = hub_edges(spark)
    salted = {r.name: round(r.rank, 9) for r in pr.pagerank(edges, vertex_bound=None).collect()}
    broadcast = {r.name: round(r.rank, 9) for r in pr.pagerank(edges, vertex_bound=100).collect()}
    assert salted == broadcast
    assert len(salted) == 63


def test_salted_labels_equal_broadcast_labels(spark):
    edges = hub_edges(spark)
    salted = sorted(lp.label_propagation(edges, vertex_bound=None).collect())
    broadcast = sorted(lp.label_propagation(edges, vertex_bound=100).collect())
    assert salted == broadcast


def test_close_ranks_are_ordered_in_full(spark):
    # Made-up ranks that agree in six decimals.
    ranks = spark.createDataFrame([("a", 1.00000001), ("b", 1.00000002), ("c", 1.00000002)], "name STRING, rank DOUBLE")
    order = lambda **kw: [r["name"] for r in pr.ranking(ranks, **kw).orderBy("pos").collect()]
    assert order(decimals=None) == ["b", "c", "a"]
    assert order() == ["a", "b", "c"]


def test_a_large_state_is_not_broadcast_in_every_round(spark):
    """The files of a large state can be small, so their size must not decide."""
    edges = materialize(spark.createDataFrame([("a", "b", 5, 0.5), ("b", "a", 5, 0.5)], "src string, dst string, w5 int, weight double"), "edges")
    ranks = materialize(pr.initial_ranks(edges), "ranks")
    state = materialize(lp.initial_labels(edges), "state")
    large = sent_each_round(ranks.withColumnRenamed("name", "src"), ROUND_BROADCAST_MAX_ROWS + 1)
    for joined, rows in ((pr.rank_step(edges, ranks, ranks.select("name"), small=False), 2),
                         (lp.label_step(edges, state, small=False), 2), (edges.join(large, "src"), 2)):
        assert joined.count() == rows
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_votes_of_a_small_graph_stay_in_place(spark):
    """A round groups the edges where they lie; only the labels are sent to them."""
    # A made-up ring, in which no name has more links than the others.
    edges = materialize(spark.range(80).selectExpr("id src", "(id + 1) % 80 dst", "1L w5"), "ring")
    placed, hot = pr.prepare_edges(edges, True, "dst", "src", RoundStore(spark))
    best = lp.best_labels(lp.label_votes(placed, materialize(lp.initial_labels(edges), "labels"), True, hot))
    assert {(r["src"], r["new_label"]) for r in best.collect()} == {(i, (i + 1) % 80) for i in range(80)}
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan[:plan.index("InMemoryRelation")], plan
    placed.unpersist()


@pytest.mark.parametrize("damping", [None, 0.85])
def test_packed_edges_give_the_same_ranks(spark, damping):
    """Repeated links count each time, names without a rank send nothing."""
    edges = hub_edges(spark).select("src", "dst", "weight")
    # Made-up links: one is repeated, one leads to a name without links of its own.
    edges = materialize(edges.union(edges.where("src = 'x'")).union(
        spark.createDataFrame([("x", "end", 0.5)], edges.schema)), "links")
    numbers = materialize(with_positions(pr.vertices_of(edges), ["name"]), "numbers")
    ranks = materialize(pr.initial_ranks(edges).where("name <> 'n03'"), "ranks")
    packed = pr.packed_rank_step(pr.packed_edges(edges, numbers), ranks, numbers, numbers.count(), damping)
    plain = pr.rank_step(edges, ranks, numbers.select("name"), True, damping)
    assert dict(packed.collect()) == pytest.approx(dict(plain.collect()))
    assert packed.count() == 64
