"""Clustering by bit planes against plain Python on small rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from castgraph.llm import centroids

VECTORS = "vec_id bigint, v array<bigint>, cluster int"


def plain(rows, k, rounds, seed):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(middle))

    order = sorted(rows, key=lambda r: (r[0] is None, digest(f"{seed}:{r[0]}"), r[1]))
    middle = [r[1] for r in order[:k]]
    for _ in range(rounds):
        groups = {}
        for _, v in rows:
            groups.setdefault(nearest(v)[1], []).append(v)
        middle = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(middle)]
    found = [(i, *nearest(v)) for i, v in rows]
    whole = sum(d for _, d, _ in found)
    return sorted(((i, c, d, sum(e for _, e, b in found if b == c), whole, digest(",".join(map(str, middle[c]))))
                   for i, d, c in found), key=str)


@pytest.mark.parametrize("size,k", [(3, 8), (1000, 8), (60, 5), ((1 << 23) - 1, 3)])
def test_clusters_equal_plain_ones(spark, size, k):
    rng = random.Random(size)
    rows = [(i, [rng.randint(-size, size) for _ in range(64)]) for i in range(70)]
    rows += [(70 + i, rows[i][1]) for i in range(9)] + [rows[3], (None, rows[4][1])]
    odd = [(200, None), (201, [1] * 63), (202, [1] * 65), (203, [None] + [1] * 63), (204, [])]
    df = spark.createDataFrame([(*r, 7) for r in rows + odd], VECTORS)
    found = centroids.cluster(df, k, rounds=4, seed=3).collect()
    assert sorted((tuple(r) for r in found), key=str) == plain(rows, k, 4, 3)


def test_few_or_no_vectors(spark):
    few = spark.createDataFrame([(1, [0] * 64, 0), (2, [-5] * 64, 0)], VECTORS)
    assert {(r["vec_id"], r["distance"]) for r in centroids.cluster(few, 8, 10, 3).collect()} == {(1, 0), (2, 0)}
    assert centroids.cluster(few.where("false"), 8, 10, 3).count() == 0
    with pytest.raises(ValueError):
        centroids.cluster(spark.createDataFrame([(1, [1 << 40] * 64, 0)], VECTORS), 8, 10, 3)


def test_products_are_exact():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-2**20, 2**20, (50, 64)), rng.integers(-300, 300, (6, 64))
    planes, other = centroids.to_planes(a, 21), centroids.to_planes(b, 10)
    assert (centroids.products(planes[:, None], other) == a @ b.T).all()
    assert (centroids.component_sums(planes) == a.sum(0)).all()
