"""The chain over text files, runs that were stopped, and a restarted stream, on small made-up novels."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from castgraph.operators import labels as lp, pagerank as pr, weights
from castgraph.plans import folders
from castgraph.sources import text_files as tf
from castgraph.sources.rounds import RoundStore, materialize
from castgraph.streaming import cooccurrence as stream


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_chain_from_plain_text(spark, tmp_path):
    novels, names, out = tmp_path / "novels", tmp_path / "names.txt", str(tmp_path / "out")
    novels.mkdir()
    (novels / "First+ part 1.txt").write_bytes("Ana met Bo.\rBo met Cy\r\nAna, Bo, Dar Moren\n\n".encode())
    (novels / "Second.TXT").write_bytes("Cy saw A|B and Bo".encode())
    names.write_text("Ana\n Bo \nCy\nBo\n\nDar Moren\nA|B\n")
    found = folders.run(spark, str(novels), str(names), out)
    # Counts: Ana-Bo 2, Bo-Cy 2.  Ana and Cy give Bo all their rank and get half of its rank each.
    assert rows(found) == [("Ana", 1.0, "Ana"), ("Bo", 1.0, "Bo"), ("Cy", 1.0, "Ana")]
    lists = spark.read.text(out + "/names/name_lists")
    assert rows(lists.select("doc", "value")) == [
        ("First+ part 1", "Ana Bo\t"), ("First+ part 1", "Ana Bo\t"), ("First+ part 1", "Bo Cy\t"), ("Second", "Cy Bo\t")]
    assert rows(spark.read.parquet(out + "/names/refused_names")) == [("A|B", 1), ("Dar Moren", 1)]
    assert rows(spark.read.text(out + "/adjacency")) == [
        ("Ana\tBo,1.00000",), ("Bo\tAna,0.50000|Cy,0.50000",), ("Cy\tBo,1.00000",)]
    assert rows(spark.read.text(out + "/label/communities")) == [("Ana\tAna,Cy",), ("Bo\tBo",)]


def test_novels_in_folders_keep_their_names(spark, tmp_path):
    given = spark.createDataFrame([("007", "x"), ("b.txt", "y")], "file_name string, value string")
    given.write.partitionBy("file_name").text(str(tmp_path / "novels"))
    assert rows(tf.novel_folder(spark, str(tmp_path / "novels")).select("file_name", "line")) == [("007", "x"), ("b.txt", "y")]


def test_stopped_runs_go_on_from_their_last_complete_round(spark):
    counts = spark.createDataFrame([(a, b, n) for x, y, n in [("a", "b", 3), ("b", "c", 1), ("c", "d", 2), ("a", "c", 1)]
                                    for a, b in ((x, y), (y, x))], "src string, dst string, cnt bigint")
    edges = materialize(weights.edge_weights(counts), "edges")
    for run, column in ((pr.pagerank, "rank"), (lp.label_propagation, "label")):
        whole = rows(run(edges, rounds=5, vertex_bound=4))
        store = RoundStore(spark, job="stopped")
        run(edges, rounds=2, store=store, vertex_bound=4)
        # What a writer leaves that is stopped in round 3: some rows and no mark of success.
        (store.load(2).limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
         .parquet(store.next_attempt(3)))
        assert store.last_round(5) == 2
        again = RoundStore(spark, store.root)
        assert rows(run(edges, rounds=5, store=again, vertex_bound=4)) == whole
        assert rows(run(edges, rounds=5, store=again, vertex_bound=4)) == whole
        assert rows(again.history().groupBy("iteration").agg(F.count(column))) == [(i, 4) for i in range(6)]


def test_restarted_stream_counts_a_repeated_line_once(spark, tmp_path):
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    loaded = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)
    for part, lines in enumerate([[(1, "Ana Bo"), (2, "nobody")], [(1, "Ana Bo"), (3, "Bo Ana Cy")]]):
        spark.createDataFrame([(i, "a.txt", i, t, loaded) for i, t in lines], stream.NOVEL_LINE_SCHEMA).coalesce(1).write.parquet(
            f"{source}/part={part}")
        stream.count_pairs(spark, source + "/*", ["Ana", "Bo", "Cy"], state)
    assert rows(stream.stream_pair_counts(spark, state).where("src < dst")) == [
        ("Ana", "Bo", 2), ("Ana", "Cy", 1), ("Bo", "Cy", 1)]
