"""Communities, clustering, similar groups, hubs and numbered text lines against plain Python."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict

import pytest

from castgraph.operators import clustering, components, cooc, labels as lp, settling, weights
from castgraph.plans import stages
from castgraph.sources import tables, text_files as tf
from castgraph.sources.numbered_lines import numbered_lines
from castgraph.sources.rounds import materialize


def check_turns(rows, edges, most_changes=settling.MOST_CHANGES):
    """Replay the turns and test every rule on the way."""
    own, linked = defaultdict(lambda: defaultdict(int)), defaultdict(set)
    for a, b, w in edges:
        if a != b:
            own[a][b] += w
            linked[a].add(b)
            linked[b].add(a)
    label = {r["name"]: r["label"] for r in rows if r["turn"] == 0}
    assert label == {n: n for e in edges for n in e[:2]}
    changes = defaultdict(int)

    def wish(name):
        support = defaultdict(int)
        for other, w in own[name].items():
            support[label[other]] += w
        if not support or changes[name] >= most_changes:
            return None
        best = min(support, key=lambda x: (-support[x], x.encode()))
        return best if support[best] > support.get(label[name], 0) else None

    for turn, moved in itertools.groupby(sorted((r for r in rows if r["turn"]), key=lambda r: r["turn"]), lambda r: r["turn"]):
        moved = {r["name"]: r["label"] for r in moved}
        assert all(wish(n) == x for n, x in moved.items())
        assert not any(linked[n] & moved.keys() for n in moved)
        label |= moved
        for n in moved:
            changes[n] += 1
    assert all(wish(n) is None for n in label)
    return label


def test_labels_settle_by_the_rules(spark):
    rng = random.Random(9)
    edges = [("two", "one", 3), ("one", "two", 3), ("self", "self", 5), ("from", "to", 1), ("zero", "naught", 0)]
    edges += [(f"n{rng.randint(0, 12)}", f"n{rng.randint(0, 12)}", rng.randint(0, 9)) for _ in range(40)]
    found = settling.settled_labels(spark.createDataFrame(edges, "src string, dst string, w5 bigint"), most_changes=3)
    label = check_turns(found.collect(), edges, most_changes=3)
    assert label["one"] == label["two"]
    assert {r["name"]: r["label"] for r in settling.last_labels(found).collect()} == label


def test_communities_of_adjacency_files_settle(spark, sf0001):
    edges = tf.parse_adjacency(tables.adjacency_lines(spark, sf0001)).select("src", "dst", "w5").collect()
    check_turns(stages.settled_communities(spark, sf0001).collect(), [tuple(e) for e in edges])


def plain_clustering(edges):
    linked = defaultdict(set)
    for a, b in edges:
        if a != b:
            linked[a].add(b)
            linked[b].add(a)
    out = {}
    for name, others in linked.items():
        n, k = sum(b in linked[a] for a, b in itertools.combinations(others, 2)), len(others)
        out[name] = (k, n, pytest.approx(n / (k * (k - 1) / 2) if k > 1 else 0.0))
    return out


def test_clustering_equals_a_plain_count(spark, sf0001):
    rng = random.Random(2)
    edges = [(rng.choice("abcdefghij"), rng.choice("abcdefghijklmnop")) for _ in range(60)] + [("hub", x) for x in "abcdefghijklmnopq"]
    found = clustering.name_clustering(spark.createDataFrame(edges, "src string, dst string"))
    assert {r["name"]: tuple(r)[1:] for r in found.collect()} == plain_clustering(edges)
    assert found.where("clustering > 1").count() == 0
    edges = [tuple(r) for r in tf.parse_adjacency(tables.adjacency_lines(spark, sf0001)).select("src", "dst").collect()]
    assert {r["name"]: tuple(r)[1:] for r in stages.name_clustering(spark, sf0001).collect()} == plain_clustering(edges)


def test_lines_have_their_real_numbers_in_files_read_in_parts(spark, tmp_path):
    rng = random.Random(7)
    texts = {"long one+.txt": "".join("x" * rng.randint(0, 30) + rng.choice(["\n", "\r\n", "\r"]) for _ in range(3000)),
             "empty.txt": "", "open end.txt": "first\n\nlast", "breaks.txt": "\n\n\n"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    wanted = {(name, i, line) for name, text in texts.items()
              for i, line in enumerate(re.split("\r\n|\r|\n", re.sub("(\r\n|\r|\n)\\Z", "", text)) if text else [], 1)}
    for size in ("128m", "1500b"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        try:
            found = numbered_lines(spark, str(tmp_path)).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert {tuple(r) for r in found} == wanted and len(found) == len(wanted)


def test_segments_join_to_whole_groups(spark):
    labels = spark.createDataFrame([(f"n{i:03d}", "big" if i % 4 else f"l{i % 8}") for i in range(200)], "name string, label string")
    whole = {r["label"]: r["members"] for r in lp.communities(labels).collect()}
    parts = defaultdict(list)
    for r in lp.community_segments(labels, most_members=7).orderBy("label", "segment").collect():
        assert r["segment"] == len(parts[r["label"]]) and r["members"].count(",") < 7
        parts[r["label"]].append(r["members"])
    assert {label: ",".join(p) for label, p in parts.items()} == whole
    edges = spark.createDataFrame([("a", f"b{i}", i / 10) for i in range(9)] + [("c", "a", 1.0)], "src string, dst string, weight double")
    rows = weights.adjacency_segments(edges, most_neighbors=4).orderBy("src", "segment").collect()
    assert [(r["src"], r["segment"], len(r["neighbors"])) for r in rows] == [("a", 0, 4), ("a", 1, 4), ("a", 2, 1), ("c", 0, 1)]
    assert [n for r in rows[:3] for n in r["neighbors"]] == weights.adjacency(edges).where("src = 'a'").first()["neighbors"]


def test_similar_groups_equal_a_plain_comparison(spark):
    rng = random.Random(1)
    rows = [(f"d{rng.randint(0, 14)}", f"n{rng.randint(0, 20)}") for _ in range(150)] + [("alone", "nobody else")]
    sets = defaultdict(set)
    for d, n in rows:
        sets[d].add(n)
    wanted = set()
    for d, own in sets.items():
        alike = sorted((-len(own & s) / len(own | s), o, len(own & s)) for o, s in sets.items() if o != d and own & s)
        wanted |= {(d, i, o, n, -s) for i, (s, o, n) in enumerate(alike[:5], 1)}
    found = cooc.similar_groups(spark.createDataFrame(rows, "doc string, name string"), "doc", "name")
    assert {tuple(r) for r in found.collect()} == wanted


def test_similar_groups_are_the_same_in_any_number_of_chunks(spark):
    """Ties go to the smaller group, also when equal groups lie in different chunks."""
    rows = [(d, n) for d in range(40) for n in range(12) if (d + n) % 4] + [(40, 99), (41, None)]
    df = spark.createDataFrame(rows, "doc int, name int")
    sets = {d: {n for g, n in rows if g == d} for d in range(40)}
    wanted = set()
    for d, own in sets.items():
        alike = sorted((-len(own & s) / len(own | s), o, len(own & s)) for o, s in sets.items() if o != d)
        wanted |= {(d, i, o, n, -s) for i, (s, o, n) in enumerate(alike[:5], 1)}
    for chunk in (3, 16, 100):
        assert {tuple(r) for r in cooc.similar_groups(df, "doc", "name", chunk=chunk).collect()} == wanted


def test_a_hub_is_split_in_joins(spark):
    """Adaptive execution spreads the links of one node over several tasks."""
    links = spark.range(60_000).selectExpr("'hub' node", "concat('n', id) other")
    pairs = materialize(links.selectExpr("node src", "other dst", "1L cnt"), "pairs")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        for joined, rows in ((components._large_star(links), 60_000), (weights.edge_weights(pairs), 60_000)):
            assert len(joined.collect()) == rows
            assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in settings:
            spark.conf.unset(key)
