"""Clustering vectors of whole numbers around centroids, with products by bit planes.

A component of p bits is a sum of its bits times powers of two, so bit i of all 64
components of a vector fits in one 64-bit number, its plane i.  The product of two
vectors is then the number of bits that their planes share, counted for every pair of
planes and weighted by both powers.  It is exact, needs p * p bit counts in place of 64
multiplications, and a vector of 12-bit components takes 96 bytes.

The vectors stay where they were written.  A round sends the centroids to them, and
gets back one sum per centroid and task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.llm.rows import stored
from castgraph.session import ship_package

WIDTH = 64
MOST_BITS = 24  # squared distances stay below 2**54, so that a bigint holds their sums
CHUNK = 4096


def to_planes(vectors: np.ndarray, bits: int) -> np.ndarray:
    """(n, 64) whole numbers as (n, bits) planes, in two's complement."""
    out = np.empty((len(vectors), bits), np.uint64)
    for i in range(bits):
        packed = np.packbits((vectors >> i & 1).astype(np.uint8), axis=1, bitorder="little")
        out[:, i] = packed.view("<u8")[:, 0]
    return out


def plane_weights(bits: int) -> np.ndarray:
    """What a bit of each plane stands for; the last plane holds the signs."""
    out = np.int64(1) << np.arange(bits, dtype=np.int64)
    out[-1] *= -1
    return out


def products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Products of vectors given as planes, by the rules of broadcasting over all but the last axis."""
    total = np.int64(0)
    for i, w in enumerate(plane_weights(one.shape[-1])):
        shared = np.int64(0)
        for j, v in enumerate(plane_weights(other.shape[-1])):
            shared = shared + np.bitwise_count(one[..., i] & other[..., j]) * v
        total = total + shared * w
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equals, and the squared distance to it."""
    distance = (products(planes, planes)[:, None] - 2 * products(planes[:, None], centroids)
                + products(centroids, centroids))
    cluster = distance.argmin(1)
    return cluster, distance[np.arange(len(planes)), cluster]


def component_sums(planes: np.ndarray) -> np.ndarray:
    """The sum of the vectors, from the number of bits set in each plane."""
    bits = np.unpackbits(planes.astype("<u8").view(np.uint8).reshape(len(planes), -1, 8), axis=2, bitorder="little")
    return plane_weights(planes.shape[1]) @ bits.sum(0, dtype=np.int64)


def _over_planes(table: DataFrame, work: Callable[[Iterator], Iterator], schema: str) -> DataFrame:
    """Apply work to the (batch, planes) of table, whose last column holds the planes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def parts():
            for batch in batches:
                for at in range(0, batch.num_rows, CHUNK):
                    part = batch.slice(at, CHUNK)
                    flat = part.column(part.num_columns - 1).flatten().to_numpy()
                    yield part, flat.view(np.uint64).reshape(part.num_rows, -1)
        yield from work(parts())

    return table.mapInArrow(run, schema)


def _moved(table: DataFrame, centroids: np.ndarray, bits: int) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down."""
    planes = to_planes(centroids, bits)

    def work(parts):
        count, total = np.zeros(len(planes), np.int64), np.zeros((len(planes), WIDTH), np.int64)
        for _, vectors in parts:
            cluster, _ = nearest(vectors, planes)
            for c in np.unique(cluster):
                count[c] += (cluster == c).sum()
                total[c] += component_sums(vectors[cluster == c])
        used = np.nonzero(count)[0]
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(count[used]), pa.array(list(total[used]), pa.list_(pa.int64()))],
                                         names=["cluster", "n", "sums"])

    # One row per task and centroid arrives, one per centroid and component is left.
    found = (_over_planes(table.select("planes"), work, "cluster bigint, n bigint, sums array<bigint>")
             .select("cluster", "n", F.posexplode("sums").alias("at", "sum"))
             .groupBy("cluster", "at").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")))
    out = centroids.copy()
    for row in found.collect():
        out[row["cluster"], row["at"]] = row["sum"] // row["n"]
    return out


def _digest(centroid: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()


def cluster(vectors: DataFrame, k: int, rounds: int, seed: int) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256 of every vector.

    vectors has vec_id (bigint) and v, an array of whole numbers (bigint).  Only arrays of
    64 components without nulls take part; components of more than 24 bits are an error.
    The k vectors whose id, with the seed before it, has the smallest SHA-256 are the first
    centroids, numbered in this order; a null id comes last, and equal ids are ordered by
    their vectors.  In each round every vector goes to the nearest centroid, the smaller
    number if there are several, and each centroid to the mean of its vectors, rounded
    down; one without vectors stays.  distance is squared, cluster_inertia its sum over the
    cluster and inertia over all.  Fewer than k vectors are as many clusters, none give no
    rows.
    """
    ship_package(vectors.sparkSession)
    whole = (F.size("v") == WIDTH) & F.forall("v", lambda x: x.isNotNull())
    kept = vectors.where(F.col("v").isNotNull() & whole).select("vec_id", "v")
    edge = kept.agg(F.max(F.array_max("v")), F.min(F.array_min("v"))).first()
    if edge[0] is None:
        none = F.lit(0).cast("bigint")
        return kept.select("vec_id", F.lit(0).alias("cluster"), none.alias("distance"), none.alias("cluster_inertia"),
                           none.alias("inertia"), F.lit("").alias("centroid_sha256"))
    bits = max(edge[0], -edge[1] - 1).bit_length() + 1
    if bits > MOST_BITS:
        raise ValueError(f"components of {bits} bits; at most {MOST_BITS} are supported")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            planes = to_planes(batch.column(1).flatten().to_numpy().reshape(-1, WIDTH), bits)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(planes.view(np.int64)), pa.list_(pa.int64()))],
                                             names=["vec_id", "planes"])

    lot: Column = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = kept.orderBy(lot.asc_nulls_last(), "v").limit(k).collect()
    centroids = np.array([row["v"] for row in first], np.int64)
    table = stored(kept.mapInArrow(pack, "vec_id bigint, planes array<bigint>"), "planes")
    for _ in range(rounds):
        centroids = _moved(table, centroids, bits)
    planes = to_planes(centroids, bits)

    def assign(parts):
        for batch, vectors_ in parts:
            number, distance = nearest(vectors_, planes)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(number, pa.int32()), pa.array(distance)],
                                             names=["vec_id", "cluster", "distance"])

    assigned = stored(_over_planes(table, assign, "vec_id bigint, cluster int, distance bigint"), "clusters")
    sums = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    facts = vectors.sparkSession.createDataFrame(
        [(int(c), s, sum(sums.values()), _digest(centroids[c])) for c, s in sums.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
