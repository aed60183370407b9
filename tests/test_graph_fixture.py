"""The whole chain on a hand-computed corpus, with exact expected values."""

from __future__ import annotations

import datetime

import pytest

from castgraph.operators import cooc, extract, labels as lp, pagerank as pr, weights
from castgraph.sources.rounds import RoundStore, materialize

T0 = datetime.datetime(2026, 1, 1, 12, 0, 0)

# Made-up lines of two tiny documents.
LINES = [
    ("a.txt", 1, "Ana met Bo and Cy."),
    ("a.txt", 2, "Ana saw Bo"),
    ("a.txt", 3, "nobody came"),
    ("a.txt", 4, "Ana, Ana!"),
    ("b.TXT", 1, "Bo asked Cy"),
    ("b.TXT", 2, "Dee and Eli"),
    ("b.TXT", 3, "Dee, Eli, Dee"),
]
NAMES = ["Ana", "Bo", "Cy", "Dee", "Eli"]


def novel_frame(spark, rows, start_id=0):
    data = [(start_id + i, f, n, text, T0) for i, (f, n, text) in enumerate(rows)]
    return spark.createDataFrame(
        data, "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING, loaded_at TIMESTAMP")


@pytest.fixture(scope="module")
def graph(spark):
    novel = novel_frame(spark, LINES)
    # A re-delivered copy of line 0 must not count twice.
    novel = novel.unionByName(novel.where("line_id = 0"))
    ln = extract.line_names(novel, NAMES)
    pairs = cooc.pair_counts(ln, "names")
    edges = materialize(weights.edge_weights(pairs, vertex_bound=len(NAMES)), "test-edges")
    return ln, pairs, edges


def test_name_lists(graph):
    ln, _, _ = graph
    got = {(r.doc, r.line_no): list(r.names) for r in ln.collect()}
    assert got == {
        ("a", 1): ["Ana", "Bo", "Cy"], ("a", 2): ["Ana", "Bo"], ("a", 4): ["Ana", "Ana"],
        ("b", 1): ["Bo", "Cy"], ("b", 2): ["Dee", "Eli"], ("b", 3): ["Dee", "Eli", "Dee"],
    }


def test_edges(graph):
    _, _, edges = graph
    got = {(r.src, r.dst): (r.cnt, r.w5) for r in edges.collect()}
    assert got == {
        ("Ana", "Bo"): (2, 66667), ("Ana", "Cy"): (1, 33333),
        ("Bo", "Ana"): (2, 50000), ("Bo", "Cy"): (2, 50000),
        ("Cy", "Ana"): (1, 33333), ("Cy", "Bo"): (2, 66667),
        ("Dee", "Eli"): (2, 100000), ("Eli", "Dee"): (2, 100000),
    }


def test_edges_without_broadcast_bound(graph, spark):
    _, pairs, edges = graph
    windowed = weights.edge_weights(pairs, vertex_bound=None)
    assert sorted(windowed.collect()) == sorted(edges.collect())


def _ranks(df):
    return {r.name: round(r.rank, 6) for r in df.collect()}


def test_pagerank_rounds(graph, spark):
    _, _, edges = graph
    store = RoundStore(spark, job="test-rank")
    final = pr.pagerank(edges, rounds=20, store=store, vertex_bound=5)
    assert _ranks(store.load(1)) == {"Ana": 0.83333, "Bo": 1.33334, "Cy": 0.83333,
                                     "Dee": 1.0, "Eli": 1.0}
    assert _ranks(store.load(2)) == {"Ana": 0.944444, "Bo": 1.111112, "Cy": 0.944444,
                                     "Dee": 1.0, "Eli": 1.0}
    assert _ranks(final) == {"Ana": 0.900028, "Bo": 1.199943, "Cy": 0.900028,
                             "Dee": 1.0, "Eli": 1.0}
    assert store.history().select("iteration").distinct().count() == 21


def test_pagerank_shuffle_path_equals_broadcast_path(graph, spark):
    _, _, edges = graph
    a = _ranks(pr.pagerank(edges, rounds=20, vertex_bound=5))
    b = _ranks(pr.pagerank(edges, rounds=20, vertex_bound=None))
    assert a == b


def test_pagerank_damped(graph):
    _, _, edges = graph
    got = _ranks(pr.pagerank(edges, rounds=20, damping=0.85, vertex_bound=5))
    assert got == {"Ana": 0.909574, "Bo": 1.180852, "Cy": 0.909574, "Dee": 1.0, "Eli": 1.0}


def test_label_rounds_swap_synchronously(graph, spark):
    _, _, edges = graph
    store = RoundStore(spark, job="test-label")
    final = lp.label_propagation(edges, rounds=10, store=store, vertex_bound=5)
    odd = {"Ana": "Bo", "Bo": "Ana", "Cy": "Bo", "Dee": "Eli", "Eli": "Dee"}
    even = {"Ana": "Ana", "Bo": "Bo", "Cy": "Ana", "Dee": "Dee", "Eli": "Eli"}
    for it in (1, 3, 9):
        assert {r.name: r.label for r in store.load(it).collect()} == odd
    for it in (2, 10):
        assert {r.name: r.label for r in store.load(it).collect()} == even
    comms = {r.label: (r.size, r.members) for r in lp.communities(final).collect()}
    assert comms == {"Ana": (2, "Ana,Cy"), "Bo": (1, "Bo"), "Dee": (1, "Dee"), "Eli": (1, "Eli")}
    flips = {r.name: (r.label_9, r.label_10, r.back)
             for r in lp.label_flips(store.history()).collect()}
    assert flips["Dee"] == ("Eli", "Dee", True)


def test_label_shuffle_path_equals_broadcast_path(graph):
    _, _, edges = graph
    a = sorted(lp.label_propagation(edges, rounds=10, vertex_bound=5).collect())
    b = sorted(lp.label_propagation(edges, rounds=10, vertex_bound=None).collect())
    assert a == b


def test_ranking_positions(graph, spark):
    _, _, edges = graph
    ranked = pr.ranking(pr.pagerank(edges, rounds=20, vertex_bound=5))
    got = [(r.pos, r.name) for r in ranked.orderBy("pos").collect()]
    assert got == [(1, "Bo"), (2, "Dee"), (3, "Eli"), (4, "Ana"), (5, "Cy")]


def test_one_way_edge(spark):
    edges = spark.createDataFrame([("X", "Y", 1.0, 100000)],
                                  "src STRING, dst STRING, weight DOUBLE, w5 BIGINT")
    store = RoundStore(spark, job="test-oneway")
    pr.pagerank(edges, rounds=2, store=store, vertex_bound=2)
    assert _ranks(store.load(0)) == {"X": 1.0}
    assert _ranks(store.load(1)) == {"X": 0.0, "Y": 1.0}
    assert _ranks(store.load(2)) == {"X": 0.0, "Y": 0.0}
    labels = {r.name: r.label for r in lp.label_propagation(edges, rounds=3, vertex_bound=2).collect()}
    assert labels == {"X": "Y", "Y": "Y"}


def test_name_only_alone_is_no_vertex(spark):
    novel = novel_frame(spark, [("c.txt", 1, "Ana Ana")])
    ln = extract.line_names(novel, NAMES)
    assert extract.mentions(ln).count() == 2
    assert cooc.pair_counts(ln, "names").count() == 0


def test_tiny_weight_is_kept(spark):
    pairs = spark.createDataFrame([("A", "B", 1), ("A", "C", 999999)], "src STRING, dst STRING, cnt BIGINT")
    got = {(r.src, r.dst): r.w5 for r in weights.edge_weights(pairs, vertex_bound=3).collect()}
    assert got == {("A", "B"): 0, ("A", "C"): 100000}


def test_document_pairs_count_documents(graph):
    ln, _, _ = graph
    pairs = cooc.group_pair_counts(extract.mentions(ln), "doc", "name")
    got = {(r.src, r.dst): r.cnt for r in pairs.collect()}
    assert got[("Ana", "Bo")] == 1 and got[("Bo", "Cy")] == 2 and got[("Dee", "Eli")] == 1
    assert ("Ana", "Dee") not in got


def test_doc_keys(spark):
    rows = [("x.txt", 1, "a"), ("y.TXT", 1, "a"), ("mytxtbook.txt", 1, "a"),
            ("a.text.txt", 1, "a"), ("b.TXT.txt", 1, "a"), ("c.Txt", 1, "a")]
    got = {r.file_name: r.doc for r in extract.doc_names(novel_frame(spark, rows)).collect()}
    assert got == {"x.txt": "x", "y.TXT": "y", "mytxtbook.txt": "mytxtbook",
                   "a.text.txt": "a.text", "b.TXT.txt": "b.TXT", "c.Txt": "c.Txt"}


def test_doc_lines_merge_copies_and_cut_final_cr(spark):
    novel = novel_frame(spark, [("x.txt", 1, "one\r"), ("x.txt", 2, None), ("x.txt", 3, "  ")])
    novel = novel.unionByName(novel)
    got = sorted((r.line_id, r.line) for r in extract.doc_lines(novel, extract.repeated_deliveries(novel)).collect())
    assert got == [(0, "one"), (2, "  ")]


def test_crowded_lines(spark):
    names = [f"N{i:03d}x" for i in range(60)]
    novel = novel_frame(spark, [("z.txt", 1, " ".join(names))])
    ln = extract.line_names(novel, names)
    row = extract.crowded_lines(ln, max_names=50).first()
    assert (row.k, row.pairs) == (60, 60 * 59)
