"""Pair counts of (group, item) rows against a plain count, with a hot group split into blocks."""

from __future__ import annotations

import itertools
import random
from collections import Counter

import pytest

from castgraph.operators import cooc


def brute_force(rows):
    groups = {}
    for g, item in rows:
        if g is not None and item is not None:
            groups.setdefault(g, set()).add(item)
    out = Counter()
    for items in groups.values():
        for a, b in itertools.permutations(sorted(items), 2):
            out[(a, b)] += 1
    return out


def made_up_rows():
    rng = random.Random(7)
    rows = [(0, rng.randrange(300)) for _ in range(900)]          # one hot group
    rows += [(g, rng.randrange(300)) for g in range(1, 400) for _ in range(rng.randrange(1, 6))]
    rows += rows[:50]                                              # repeated rows
    rows += [(None, 5), (3, None), (None, None)]                   # nulls
    return rows


@pytest.mark.parametrize("block", [1, 3, 16, 2048])
def test_group_pair_counts_equal_plain_count(spark, block):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "g BIGINT, item BIGINT")
    got = {(r.src, r.dst): r.cnt for r in cooc.group_pair_counts(df, "g", "item", block=block).collect()}
    assert got == dict(brute_force(rows))


def test_string_items_and_single_item_groups(spark):
    rows = [("o1", "x"), ("o1", "y"), ("o1", "x"), ("o2", "y"), ("o3", "z"), ("o3", "x"), ("o3", "y")]
    df = spark.createDataFrame(rows, "g STRING, item STRING")
    got = {(r.src, r.dst): r.cnt for r in cooc.group_pair_counts(df, "g", "item", block=2).collect()}
    assert got == dict(brute_force(rows))
