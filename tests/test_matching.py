"""Dictionary matching: the Spark pattern against a plain statement of the scan."""

from __future__ import annotations

import random

from hypothesis import given, settings, strategies as st

from castgraph.functions.matching import dictionary_pattern, scan_leftmost_longest
from castgraph.operators import extract
from tests.test_graph_fixture import novel_frame


def spark_scan(spark, lines, names):
    novel = novel_frame(spark, [("t.txt", i + 1, s) for i, s in enumerate(lines)])
    got = {r.line_no: list(r.names) for r in extract.line_names(novel, names).collect()}
    return [got.get(i + 1, []) for i in range(len(lines))]


def test_nested_names_longest_first(spark):
    assert spark_scan(spark, ["甲乙丙见甲乙"], ["甲乙", "甲乙丙"]) == [["甲乙丙", "甲乙"]]


def test_latin_names_not_inside_words(spark):
    lines = ["Anabel Ana xAna Ana2 Ana,Bo", "ana ANA", "\u00c9\u0301Ana"]
    names = ["Ana", "Bo", "Anabel"]
    assert spark_scan(spark, lines, names) == [
        ["Anabel", "Ana", "Ana", "Ana", "Bo"], [], ["Ana"]]


def test_refused_longer_candidate_falls_back_to_shorter(spark):
    # 'Anab' would end inside the Latin word 'Anabx'; 'An' ends before a letter too.
    assert spark_scan(spark, ["Anabx 甲Ana"], ["Anab", "An", "Ana"]) == [["Ana"]]


def test_names_with_pattern_characters(spark):
    names = ["a.b", "(x)", "c|d", "e\\Ef", "$Saix", "#边"]
    lines = ["za.b (x) c|d e\\Ef $Saix #边 axb"]
    assert spark_scan(spark, lines, names) == [scan_leftmost_longest(lines[0], names)]


ALPHABET = ["甲", "乙", "丙", "A", "b", "c", " ", ",", "é"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, min_size=1, max_size=4), min_size=1, max_size=12),
       st.lists(st.text(alphabet=ALPHABET, min_size=0, max_size=40), min_size=1, max_size=8))
def test_pattern_equals_plain_scan(spark, names, lines):
    names = [n for n in names if n.strip()]
    if not names:
        return
    assert spark_scan(spark, lines, names) == [scan_leftmost_longest(s, names) for s in lines]


def test_pattern_is_deterministic():
    names = [random.Random(1).choice(["a", "b"]) * k for k in range(1, 5)]
    assert dictionary_pattern(names) == dictionary_pattern(list(reversed(names)))
