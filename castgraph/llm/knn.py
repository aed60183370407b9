"""Exact nearest neighbours by inner product: a Voronoi join.

Queries are grouped by the nearest of a few pivots.  For a query q at distance r
or less from its pivot p, the product with a vector v lies within r*|v| of p*v.
So the k-th largest of p*v - r*|v| over all vectors is a bound that the k-th
neighbour of every query in the group reaches, and a vector is sent to the group
only if p*v + r*|v| reaches that bound too.  Each group is then solved on its own,
in as many blocks as its queries and the vectors sent to it need, and the best of
the blocks are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castgraph.llm.rows import stored
from castgraph.session import ship_package

BLOCK_QUERIES = 2_048
BLOCK_VECTORS = 16_384
MOST_PIVOTS = 1_024
SLACK = 1e-6  # relative room for rounding in the bounds


def matrix(lists: pa.ListArray) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    offsets = lists.offsets.to_numpy()
    lengths = np.diff(offsets)
    values = lists.values.to_numpy(zero_copy_only=False)[offsets[0]:offsets[-1]].astype(float)
    if len(lengths) and (lengths == lengths[0]).all():
        return values.reshape(len(lengths), lengths[0])
    out = np.zeros((len(lengths), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = values
    return out


def _products(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    width = min(vectors.shape[1], pivots.shape[1])
    return vectors[:, :width] @ pivots[:, :width].T


def _near(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each vector and the distance to it."""
    squares = (vectors ** 2).sum(1)[:, None] - 2 * _products(vectors, pivots) + (pivots ** 2).sum(1)
    nearest = squares.argmin(1)
    return nearest, np.sqrt(np.maximum(squares[np.arange(len(vectors)), nearest], 0)) * (1 + SLACK) + SLACK


def best(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The k best vectors of the table for each query, without the query's own row."""
    q, v = matrix(queries["v"].combine_chunks()), matrix(vectors["v"].combine_chunks())
    ids, rows = vectors["id"].to_numpy(), vectors["row"].to_numpy()
    order = np.lexsort([rows, ids])  # so that of equal scores the smaller id comes first
    v, ids, rows, own = v[order], ids[order], rows[order], queries["row"].to_numpy()
    out = []
    for a in range(0, len(q), 256):
        scores = _products(q[a:a + 256], v)
        scores[own[a:a + 256, None] == rows] = -np.inf
        keep = min(k, scores.shape[1])
        least = np.partition(scores, -keep, axis=1)[:, -keep]
        for i, row in enumerate(scores):
            at = np.nonzero((row >= least[i]) & (row > -np.inf))[0]
            at = at[np.argsort(-row[at], kind="stable")[:k]]
            out.append((np.full(len(at), a + i), ids[at], row[at].astype(np.int64)))
    whose, found, score = (np.concatenate(x) for x in zip(*out))
    return pa.table({"row": own[whose], "query_id": queries["id"].to_numpy()[whose], "vec_id": found, "score": score})


def _blocks(rows: dict[int, int], size: int) -> Column:
    """The number of blocks of a row's group, of about size rows each."""
    known = [F.lit(x) for g, n in rows.items() for x in (g, max(1, -(-n // size)))]
    return F.coalesce(F.create_map(*known)[F.col("group")], F.lit(1)) if known else F.lit(1)


def nearest(points: DataFrame, k: int, pivots_per_root: float = 1 / 8, block_queries: int = BLOCK_QUERIES,
            block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """query_id, rank, vec_id, score: the k largest inner products of every query.

    points has id (bigint), v (array of whole numbers as bigint) and is_query.
    Every row but the query's own is a candidate; equal scores go to the smaller
    id.  Rows whose id or v is null take no part, and vectors of different length
    count as filled up with zeros.  A query with fewer candidates gets them all.

    The number of pivots grows with the square root of the number of queries, by
    pivots_per_root.  block_queries and block_vectors bound what one task holds.
    """
    spark = points.sparkSession
    ship_package(spark)
    points = stored(points.where("id is not null and v is not null")
                    .withColumn("row", F.monotonically_increasing_id()), "vectors")
    queries = points.where("is_query").select("row", "id", "v")
    n_queries = queries.count()
    wanted = min(MOST_PIVOTS, max(1, math.ceil(pivots_per_root * math.sqrt(n_queries))))
    chosen = queries.orderBy(F.xxhash64("id"), "row").limit(wanted).select("v").toArrow()
    pivots = matrix(chosen["v"].combine_chunks()) if n_queries else np.zeros((1, 0))

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            nearest_pivot, distance = _near(matrix(b.column(2)), pivots)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(nearest_pivot), pa.array(distance)],
                                             names=["row", "id", "v", "group", "distance"])

    grouped = stored(queries.mapInArrow(group, "row bigint, id bigint, v array<bigint>, group bigint, distance double"),
                     "query_groups")
    summary = grouped.groupBy("group").agg(F.max("distance").alias("radius"), F.count("*").alias("n")).toPandas()
    groups = summary["group"].to_numpy(np.int64)
    centres, radius = pivots[groups], summary["radius"].to_numpy(float)

    def reach(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and largest product that each vector can have with a query of each group."""
        middle, room = _products(v, centres), np.linalg.norm(v, axis=1)[:, None] * radius
        room += SLACK * (1 + np.abs(middle))
        return middle - room, middle + room

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.zeros((0, len(groups)))
        for b in batches:
            top = np.sort(np.concatenate([top, reach(matrix(b.column(0)))[0]]), axis=0)[-k - 1:]
        yield pa.RecordBatch.from_arrays([pa.array(np.tile(groups, len(top))), pa.array(top.ravel())],
                                         names=["group", "least"])

    # One more than k, since a query is no candidate of its own.
    largest = Window.partitionBy("group").orderBy(F.desc("least"))
    bounds = {r["group"]: r["least"] for r in
              points.select("v").mapInArrow(summarise, "group bigint, least double")
              .withColumn("place", F.row_number().over(largest)).where(F.col("place") <= k + 1)
              .where(F.col("place") == k + 1).collect()}
    bound = np.array([bounds.get(g, -np.inf) for g in groups])

    def wanted_by(v: np.ndarray) -> np.ndarray:
        """Whether each group (column) needs each vector (row)."""
        return reach(v)[1] >= bound

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((wanted_by(matrix(b.column(0))).sum(0) for b in batches), np.zeros(len(groups), int))
        yield pa.RecordBatch.from_arrays([pa.array(groups), pa.array(total)], names=["group", "n"])

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at, to = np.nonzero(wanted_by(matrix(b.column(2))))
            yield pa.RecordBatch.from_arrays([*(c.take(pa.array(at)) for c in b.columns), pa.array(groups[to])],
                                             names=["row", "id", "v", "group"])

    # A group's queries and vectors are cut into blocks, and every pair of blocks is one unit of work.
    sent = {r["group"]: r["n"] for r in points.select("v").mapInArrow(count, "group bigint, n bigint")
            .groupBy("group").agg(F.sum("n").alias("n")).collect()}
    query_blocks = _blocks({int(g): int(n) for g, n in zip(groups, summary["n"])}, block_queries)
    vector_blocks = _blocks(sent, block_vectors)

    def dealt(rows: DataFrame, own: tuple[str, Column], other: tuple[str, Column]) -> DataFrame:
        """Each row in one block of its own kind, copied to every block of the other kind."""
        return (rows.withColumn(own[0], F.pmod(F.xxhash64("row"), own[1]).cast("int"))
                .withColumn(other[0], F.explode(F.sequence(F.lit(0), other[1] - 1))))

    left = dealt(grouped, ("qb", query_blocks), ("vb", vector_blocks))
    right = dealt(points.select("row", "id", "v").mapInArrow(route, "row bigint, id bigint, v array<bigint>, group bigint"),
                  ("vb", vector_blocks), ("qb", query_blocks))

    def solve(q: pa.Table, v: pa.Table) -> pa.Table:
        if not q.num_rows or not v.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("row", "query_id", "vec_id", "score")})
        return best(q, v, k)

    keys = ["group", "qb", "vb"]
    found = (left.select(*keys, "row", "id", "v").groupBy(*keys)
             .cogroup(right.select(*keys, "row", "id", "v").groupBy(*keys))
             .applyInArrow(solve, "row bigint, query_id bigint, vec_id bigint, score bigint"))
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
