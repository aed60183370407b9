"""Passages that very many documents share, against plain Python."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import zstandard

from castgraph.llm import passages

LETTERS = "abcdefghijklmnopqrstuvwxyz "


def texts_with(shared: str, n: int) -> list[str]:
    """Made-up texts that differ but for one phrase."""
    rng = random.Random(3)
    noise = lambda: "".join(rng.choice(LETTERS) for _ in range(60))
    return [noise() + shared + noise() for _ in range(n)]


def test_runs_of_a_common_phrase_are_spread():
    texts = [t.encode() for t in texts_with("the phrase of forty letters that all have", 2000)]
    found = [passages.runs(t) for t in texts]
    key, n = np.unique(np.concatenate([f[:, 0] for f in found]), return_counts=True)
    heavy = key[n >= 500]
    assert len(heavy)
    starts = [f[np.isin(f[:, 0], heavy), 1].astype(np.int64) for f in found]
    order = pa.array(range(len(texts)))
    batch = pa.RecordBatch.from_arrays(
        [order, order, order, pa.array([zstandard.compress(t) for t in texts]), pa.array(starts, pa.list_(pa.int64()))],
        names=["file", "row", "doc_id", "raw", "starts"])
    (sent,) = passages._passages(64, heavy)(iter([batch]))
    sizes = [len(passages._unpack(pa.chunked_array([[blob]]), *[np.uint64] * 2, *[np.int64] * 4, np.int8, np.uint8)[0])
             for blob in sent.column(1).to_pylist()]
    assert len(sizes) == 64 and max(sizes) < 2 * sum(sizes) / len(sizes)


def test_heavy_anchors_change_no_result(spark, monkeypatch):
    texts = texts_with("a phrase of some thirty letters", 150) + texts_with("a longer passage " * 5, 150)[::-1]
    docs = spark.createDataFrame([(i * 7 % 300, t) for i, t in enumerate(texts)], "doc_id bigint, text string")
    light = sorted(map(tuple, passages.remove_repeats(docs).collect()))
    monkeypatch.setattr(passages, "HEAVY_RUNS", 20)
    monkeypatch.setattr(passages, "SAMPLED", 1)
    raw = passages.positioned(docs).selectExpr(*passages.POSITION, "cast(text as binary) raw")
    assert len(passages._heavy_anchors(raw))
    assert sorted(map(tuple, passages.remove_repeats(docs).collect())) == light
    assert sum(r[2] > 0 for r in light) >= 149


def test_repeated_ids_do_not_hide_an_earlier_document(spark):
    text = texts_with("", 1)[0]
    docs = spark.createDataFrame([(7, text), (1, text), (7, text), (7, text)], "doc_id bigint, text string").coalesce(1)
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 2)
    try:
        found = passages.remove_repeats(docs).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted((r["doc_id"], r["n_removed"]) for r in found) == [(1, 0)] + [(7, len(text))] * 3


def test_previous_smaller_positions_find_every_earlier_passage():
    rng = np.random.default_rng(1)
    for n in [0, 1, 2, 40] * 20:
        words, docs = [rng.integers(0, 3, n).astype(np.uint64) for _ in range(2)], rng.integers(0, 5, n)
        rows = list(zip(*words, docs)) if n else []
        wanted = [any(o[:2] == r[:2] and o[2] < r[2] for o in rows) for r in rows]
        assert passages.repeated(words, docs).tolist() == wanted
