"""The mix of sources against a plain computation of its targets, with sources of one and of many blocks."""

from __future__ import annotations

import random

import numpy as np
import pytest

from castgraph.llm import mixing


def plain_targets(sizes: dict, weights=(1, 2, 3), most=3):
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_sources, left = {}, set(order), sum(sizes.values())
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_sources}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        open_sources -= full
    return target


@pytest.mark.parametrize("block", [4096, 16])
def test_sources_come_near_their_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block)
    rng = random.Random(block)
    docs = [(i, "w " * int(rng.lognormvariate(3, 1)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(400)]
    docs += [(400, "w " * 9, "tiny"), (401, None, "empty"), (None, "w w", "b"), docs[7]]
    found = mixing.mix(spark.createDataFrame(docs, "doc_id bigint, text string, source string"), carry=["source"]).collect()
    sizes = {s: sum(len((t or "").split()) for _, t, x in docs if x == s) for s in {d[2] for d in docs}}
    target = plain_targets(sizes)
    assert len(found) == len(docs)
    for source in sizes:
        own = [r for r in found if r["source"] == source]
        assert own[0]["target"] == pytest.approx(target[source])
        assert all(0 <= r["taken"] <= 3 * r["size"] for r in own)
        # With small blocks only a few documents are left to decide at the end.
        near = 0.02 * target[source] if 30 < len(own) < block else max(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - target[source]) <= near


def test_exchange_only_improves():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 3, 40):
        size, chosen = rng.integers(0, 500, n), rng.integers(0, 2, n).astype(float)
        words = 0.4 * size.sum()
        out = mixing.exchange(chosen, size, words)
        assert abs(out @ size - words) <= abs(chosen @ size - words)
        assert n < 40 or abs(out @ size - words) < 3
