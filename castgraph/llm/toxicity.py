"""Toxicity scores from a sparse logistic regression over hashed word features.

A text's features are its words, word pairs and pairs with one word between, each
hashed to one of 2^BITS places.  The weights are learned online by
FTRL-proximal: every place has its own learning rate, and the L1 term keeps all
places at zero that do not earn their weight.  What is left is a few thousand
numbers, small enough to send to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.llm.rows import stored
from castgraph.llm.words import map_texts

BITS = 22
CACHED_WORDS = 200_000
PAIR, SKIP, SPREAD = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))
# Bytes that separate words: all ASCII characters but letters and digits.
_BREAKS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def features(text: bytes) -> np.ndarray:
    """Places of the features of a text, with repeats."""
    words = text.lower().translate(_BREAKS).split()
    one = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    pair = one[:-1] * PAIR + one[1:]
    skip = one[:-2] * SKIP + one[2:]
    return (np.concatenate([one, pair, skip]) * SPREAD >> np.uint64(64 - BITS)).astype(np.int32)


def ftrl(examples: list[tuple[int, np.ndarray]], epochs: int, alpha: float, beta: float,
         l1: float, l2: float) -> np.ndarray:
    """Weights of all places and, last, of the constant; examples are (label, distinct places)."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at):
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    for _ in range(epochs):
        for label, places in examples:
            at = np.append(places, 1 << BITS)
            w = weights(at)
            g = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(slice(None))


def train(docs: DataFrame, labels: DataFrame, most_documents: int = 12_000, epochs: int = 5,
          alpha: float = 3.0, beta: float = 1.0, l1: float = 4.0, l2: float = 0.0) -> DataFrame:
    """place, weight: the weights that are not zero, learned from labelled documents.

    labels has doc_id and toxic (0 or 1).  The classifier is fitted on at most
    most_documents of them, those with the smallest hash of their doc_id; this
    bounds the one task that learns.  Documents without a label or without an id
    teach nothing, and a doc_id labelled twice counts as toxic if one label says so.
    """
    order = F.xxhash64("doc_id")
    chosen = (labels.where("doc_id is not null and toxic is not null")
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(order, "doc_id").limit(most_documents))

    def read(texts: list[bytes]) -> dict[str, pa.Array]:
        return {"places": pa.array([np.unique(features(t)) for t in texts], pa.list_(pa.int32()))}

    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    examples = map_texts(known, ["doc_id", "toxic"], "places array<int>", read)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(y, np.asarray(p.values)) for b in batches for y, p in zip(b.column(0).to_pylist(), b.column(1))]
        w = ftrl(rows, epochs, alpha, beta, l1, l2)
        at = np.nonzero(w)[0]
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(w[at])], names=["place", "weight"])

    one_task = examples.repartition(1).sortWithinPartitions(order, "doc_id").select("toxic", "places")
    return stored(one_task.mapInArrow(learn, "place int, weight double"), "weights")


def score(docs: DataFrame, weights: DataFrame, carry: list[str]) -> DataFrame:
    """carry..., score (0 to 1) of every document's whole text.

    Null texts are empty; a text without known features gets the score of the
    constant alone, 0.5 when nothing was learned.
    """
    rows = weights.toPandas()
    places, values = rows["place"].to_numpy(np.int32), rows["weight"].to_numpy(np.float64)
    model = docs.sparkSession.sparkContext.broadcast((places, values))
    dense: list[np.ndarray] = []

    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        if not dense:
            dense.append(np.zeros((1 << BITS) + 1, np.float32))
            dense[0][model.value[0]] = model.value[1]
        table, out = dense[0], []
        for text in texts:
            at = features(text)
            known = np.unique(at[table[at] != 0])
            out.append(float(table[-1]) + float(table[known].sum(dtype=np.float64)))
        return {"score": pa.array(1 / (1 + np.exp(-np.clip(np.array(out, float), -35, 35))))}

    return map_texts(docs, carry, "score double", work)
