"""Reports and checks of the novel jobs on small made-up tables, with results worked out by hand."""

from __future__ import annotations

import datetime
import os
import random

import pytest

from castgraph.functions.matching import is_latin_letter, scan_leftmost_longest
from castgraph.operators import components, extract, labels, segments, spellings
from castgraph.plans import novel as jobs
from castgraph.sources import text_files as tf

LOADED = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)


def lines(spark, *texts, file="a.txt"):
    rows = [(i, file, i, t, LOADED) for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(
        rows, "line_id bigint, file_name string, line_no bigint, line string, loaded_at timestamp")


def names(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "name string")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("texts, expected", [
    (["甲乙丙"], False),              # only overlaps the match
    (["甲乙丙丁", "x"], False),
    (["己乙丙"], True),               # inside a longer match
    (["己乙丙", "甲乙丙"], False),    # one of two is not
    (["nothing"], False),
])
def test_name_is_shadowed_only_inside_longer_matches(spark, texts, expected):
    known = ["甲乙", "乙丙", "己乙丙"]
    got = dict(rows(extract.unmatched_names(lines(spark, *texts), names(spark, *known), known)))
    assert got["乙丙"] is expected


def test_name_inside_a_latin_word_is_shadowed(spark):
    got = rows(extract.unmatched_names(lines(spark, "Anabel sang"), names(spark, "Ana"), ["Ana"]))
    assert got == [("Ana", True)]


def test_latin_letters_of_all_forms():
    assert [is_latin_letter(c) for c in "aÉＡKж甲1"] == [True, True, True, True, False, False, False]


def test_large_dictionary_matches_like_a_plain_scan(spark):
    draw = random.Random(7)
    known = {"".join(draw.choice("甲乙丙丁戊己庚辛壬癸子丑寅卯") for _ in range(draw.randint(4, 7))) for _ in range(70_000)}
    assert len(known) > 60_000
    texts = ["".join(draw.choice("甲乙丙丁戊己庚辛壬癸子丑寅卯 ") for _ in range(60)) for _ in range(40)]
    got = {r.line_id: r.names for r in extract.line_names(lines(spark, *texts), sorted(known)).collect()}
    assert got == {i: found for i, t in enumerate(texts, 1) if (found := scan_leftmost_longest(t, known))}


def test_repeated_deliveries_are_counted_and_merged(spark):
    once = lines(spark, "one\r", "two", None)
    given = once.union(once.where("line_id = 2")).union(once.where("line_id = 2"))
    repeats = extract.repeated_deliveries(given)
    assert rows(repeats) == [(2, 3)]
    assert rows(extract.doc_lines(given, repeats)) == [(1, "a", 1, "one"), (2, "a", 2, "two")]


def test_unwritable_pairs_are_reported(spark):
    pairs = spark.createDataFrame([("A", "B", 2), ("A", "C,D", 1)], "src string, dst string, cnt bigint")
    assert rows(tf.pairs_text(pairs)) == [("A", "B", "A,B\t2")]
    assert rows(tf.refused_pairs(pairs)) == [("A", "C,D", 1, "delimiter_in_name")]


def test_extraction_writes_names_with_spaces(spark, tmp_path):
    folder = str(tmp_path)
    lines(spark, "Dar Moren met Ana", "A\tB").write.parquet(os.path.join(folder, "novel_lines.parquet"))
    entries = [(1, "Dar Moren"), (2, "Ana"), (3, "A\tB")]
    spark.createDataFrame(entries, "entry_no bigint, name string").write.parquet(
        os.path.join(folder, "name_dictionary.parquet"))
    found = jobs.NovelGraph(spark, folder, str(tmp_path / "out"))
    jobs._write_name_lists(extract.name_lists(found.line_names), found.out, jobs.LINE_DELIMITERS)
    written = spark.read.text(found.out("name_lists")).select("value")
    assert rows(written) == [("\t",), ("Dar Moren Ana\t",)]
    assert rows(spark.read.parquet(found.out("refused_names"))) == [("A\tB", 1)]


def test_spellings_that_exact_matching_misses(spark):
    novel = lines(spark, "ANA, ana and Ana; ANA", "Re\u0301a Anas", "ANA", None)
    found = spellings.missed_spellings(novel.union(novel), names(spark, "Ana", "R\u00e9a", "AnA"))
    assert rows(found) == [("AnA", "ANA", 3, 2), ("AnA", "ana", 1, 1), ("Ana", "ANA", 3, 2), ("Ana", "ana", 1, 1),
                           ("R\u00e9a", "Re\u0301a", 1, 1)]


def test_parts_of_a_graph(spark):
    edges = spark.createDataFrame([("d", "c"), ("c", "b"), ("x", "x"), ("y", "z"), ("b", "d")], "src string, dst string")
    assert rows(components.connected_names(edges)) == [
        ("b", "b", 3), ("c", "b", 3), ("d", "b", 3), ("x", "x", 1), ("y", "y", 2), ("z", "y", 2)]


def test_label_changes_tell_swaps_from_moves(spark):
    states = {"a": "abab", "b": "baba", "c": "cabb"}
    history = spark.createDataFrame([(i, n, s) for n, states in states.items() for i, s in enumerate(states)],
                                    "iteration int, name string, label string")
    assert rows(labels.label_changes(history)) == [(1, 3, 0, 2), (2, 3, 2, 2), (3, 2, 2, 2)]


def test_terms_against_the_scan(spark):
    novel = lines(spark, "AnaBo", "Ana Bo", None)
    terms = spark.createDataFrame(
        [(1, [("Ana", "nr"), ("Bo", None), ("Bo", "x")]), (2, [("Ana", "nr")]), (3, [("Ana", "nr")]), (9, [("Ana", "nr")])],
        "line_id bigint, terms array<struct<term string, nature string>>")
    known = names(spark, "Ana", "Bo")
    lists = segments.term_name_lists(terms, novel, known)
    assert rows(lists) == [(1, "a", 1, ["Ana", "Bo", "Bo"]), (2, "a", 2, ["Ana"]), (3, "a", 3, ["Ana"])]
    assert rows(segments.compare_with_scan(terms, novel, known, ["Ana", "Bo"])) == [
        ("Ana", 2, 1, 1, 1, 0), ("Bo", 2, 1, 0, 1, 1)]


def test_graph_of_one_document_equals_the_whole_run(spark, tmp_path):
    folder = str(tmp_path)
    lines(spark, "Ana Bo", "Bo Cy", "Ana Bo Cy", "Di").write.parquet(os.path.join(folder, "novel_lines.parquet"))
    spark.createDataFrame([(i, n) for i, n in enumerate(["Ana", "Bo", "Cy", "Di"])], "entry_no bigint, name string"
                          ).write.parquet(os.path.join(folder, "name_dictionary.parquet"))
    alone = rows(jobs.novel_graphs_run(spark, folder))
    whole = rows(jobs.character_graph_run(spark, folder))
    assert [(d, n, round(r, 9), label) for d, n, r, label in alone] == [
        ("a", n, round(r, 9), label) for n, r, label in whole] and len(whole) == 3
