"""Near-duplicate documents by SimHash fingerprints, linked through Golay codes.

A fingerprint has 64 bits; a bit is set when it is set in more than half of the
hashes of the text's shingles.  Fingerprints link when at most three bits
differ.  One of their four quarters is then equal, and of the two halves of the
rest one has at most one differing bit.  Words one bit apart share the codeword
that one of them decodes to (see golay).  So for each quarter and half a
fingerprint is stored under the quarter and the half's codeword, and looked up
under the codewords nearby: every link meets in a join on equal keys of 28 bits,
and the differing bits are counted there.

Copies share a fingerprint and are collapsed before the join, so a text copied a
million times is looked up once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.llm import golay
from castgraph.operators.components import component_roots
from castgraph.llm.rows import stored
from castgraph.llm.words import map_texts

QUARTER_BITS, CODE_BITS = 16, 12
HALVES = (16, 40)  # first bits of the halves of the rest, when the quarter comes first
MOST_BITS = 3
CHUNK = 1 << 16

_hash = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text as a signed 64-bit number; 0 without words."""
    words = text.lower().split()  # on bytes, only A-Z and ASCII white space count
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(_hash, shingles), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at:at + CHUNK].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, carry: Sequence[str] = ()) -> DataFrame:
    """doc_id, carry..., fingerprint of every document."""
    def work(texts: list[bytes]) -> dict[str, pa.Array]:
        return {"fingerprint": pa.array([fingerprint(t, shingle_words) for t in texts], pa.int64())}

    return map_texts(docs, ["doc_id", *carry], "fingerprint bigint", work)


def _keys(values: np.ndarray, lookup: bool) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the fingerprints and, for each key, the place of its fingerprint."""
    bits = values.view(np.uint64)
    keys, places = [], []
    for first in range(0, 64, QUARTER_BITS):
        turned = bits >> np.uint64(first) | bits << np.uint64(-first % 64)
        quarter = (turned & np.uint64((1 << QUARTER_BITS) - 1)).astype(np.int64)
        for start in HALVES:
            word = (turned >> np.uint64(start) & np.uint64((1 << golay.LENGTH) - 1)).astype(np.int64)
            codes = golay.nearby(word) if lookup else golay.nearest(word)[:, None]
            place, choice = np.nonzero(codes >= 0)
            part = len(keys) << QUARTER_BITS + CODE_BITS
            keys.append(part + (quarter[place] << CODE_BITS) + codes[place, choice])
            places.append(place)
    return np.concatenate(keys), np.concatenate(places)


def _keyed(distinct: DataFrame, lookup: bool, name: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for at in range(0, len(values), CHUNK // 16):
                part = values[at:at + CHUNK // 16]
                keys, places = _keys(part, lookup)
                yield pa.RecordBatch.from_arrays([pa.array(keys.astype(np.int32)), pa.array(part[places])],
                                                 names=["key", name])

    return distinct.select("fingerprint").mapInArrow(run, f"key int, {name} bigint")


def links(distinct: DataFrame) -> DataFrame:
    """node, other: all pairs of the distinct fingerprints with at most MOST_BITS differing bits."""
    near = F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= MOST_BITS
    return (_keyed(distinct, True, "node").join(_keyed(distinct, False, "other"), "key")
            .where((F.col("other") < F.col("node")) & near).select("node", "other").distinct())


def near_groups(docs: DataFrame, shingle_words: int, carry: Sequence[str] = ()) -> DataFrame:
    """One row per document with its fingerprint and its group of near copies.

    docs has doc_id (bigint) and text.  Returns doc_id, carry..., fingerprint
    (bigint), component_id and kept.  component_id is the smallest doc_id that
    links reach, null when all of them are null.  kept marks one row of each
    group: a row with that doc_id.  Null texts are empty; texts without words
    have fingerprint 0 and link like any other.  An empty table gives an empty
    result.
    """
    marked = stored(fingerprints(docs, shingle_words, carry)
                    .withColumn("row", F.monotonically_increasing_id()), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "row")).alias("first")
    distinct = stored(marked.groupBy("fingerprint").agg(first), "fingerprints")
    roots = component_roots(links(distinct)).withColumnRenamed("node", "fingerprint")
    rooted = stored(distinct.join(roots, "fingerprint", "left")
                    .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "roots")
    groups = rooted.groupBy("root").agg(F.min("first").alias("first"))
    member = rooted.select("fingerprint", "root").join(groups, "root").select("fingerprint", "first")
    return marked.join(member, "fingerprint").select(
        "doc_id", *carry, "fingerprint", F.col("first.doc_id").alias("component_id"),
        (F.col("row") == F.col("first.row")).alias("kept"))
