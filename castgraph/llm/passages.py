"""Removal of passages that an earlier document already has, by sorted passages.

A passage is LENGTH bytes.  In the sorted suffixes of the corpus, the longest previous
factor of a place is what it shares with the nearest suffixes before and after it that
belong to a smaller document (the previous and next smaller positions).  A passage
repeats an earlier one if that factor has LENGTH bytes or more.  The sort is split so
that every task orders only suffixes that can meet:

1. Each passage is represented by its anchor, the piece of ANCHOR bytes in it with
   the smallest hash.  Equal passages have equal anchors, and neighbouring passages
   mostly share theirs, so about one anchor in seventeen bytes is left.
2. Anchors are brought together by hash.  Those that only one document has are done.
3. The passages around the others are brought together by anchor and sorted; those
   whose previous factor is long enough are marked.
4. The marked bytes are cut out of the documents.

What many documents share is settled inside each batch where possible: of equal
runs only those of the batch's first document are sent on.  An anchor may still
have more runs than a task can sort, as a common phrase has in different
surroundings.  The passages of such heavy anchors are brought together by their own
hash instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.llm.rows import POSITION, positioned
from castgraph.llm.words import map_texts
from castgraph.session import ship_package

LENGTH, ANCHOR = 50, 20
PIECES = LENGTH - ANCHOR + 1
BUCKET_BYTES = 32 << 20
CHUNK = 1 << 22
# An anchor with so many runs is heavy; they are counted in one of SAMPLED pieces of PIECE bytes.
HEAVY_RUNS, SAMPLED, PIECE = 50_000, 64, 4096
FACTOR, MIX = 0x9E3779B97F4A7C15, np.uint64(0xD6E8FEB86659FD93)
PLACE = np.uint64((1 << 24) - 1)
LAST = np.iinfo(np.int64).max


def _combined(values: np.ndarray, have: int, want: int) -> np.ndarray:
    """Hashes of want bytes from hashes of have bytes, want at most twice have."""
    step = want - have
    return values[:-step] * np.uint64(pow(FACTOR, step, 1 << 64)) + values[step:] * np.uint64(3 if step < have else 1)


def runs(text: bytes) -> np.ndarray:
    """Rows (anchor hash, first passage, number of passages, hash of the run's bytes) of a text.

    A run is a series of neighbouring passages with the same anchor.
    """
    out = [np.zeros((0, 4), np.uint64)]
    for at in range(0, len(text) - LENGTH + 1, CHUNK):
        codes = np.frombuffer(text, np.uint8, min(len(text) - at, CHUNK + LENGTH - 1), at).astype(np.uint64)
        size, value = 1, (codes + np.uint64(1)) * MIX
        while size < ANCHOR:
            step = min(2 * size, ANCHOR)
            value, size = _combined(value, size, step), step
        anchor = (value ^ value >> np.uint64(29)) * MIX
        whole = _combined(_combined(value, ANCHOR, 2 * ANCHOR), 2 * ANCHOR, LENGTH)
        # The smallest anchor of each passage, the first of equal ones, with its place.
        least, size = anchor & ~PLACE | np.arange(len(anchor), dtype=np.uint64), 1
        while size < PIECES:
            step = min(size, PIECES - size)
            least, size = np.minimum(least[:-step], least[step:]), size + step
        place = (least & PLACE).astype(np.int64)
        first = np.nonzero(np.diff(place, prepend=-1))[0]
        last = np.append(first[1:], len(place)) - 1
        content = (whole[first] * MIX ^ whole[last] >> np.uint64(7)) * MIX + (last - first).astype(np.uint64)
        out.append(np.column_stack([anchor[place[first]], (first + at).astype(np.uint64),
                                    (last - first + 1).astype(np.uint64), content]))
    return np.concatenate(out)


def _pack(*arrays: np.ndarray | bytes) -> bytes:
    parts = [a if isinstance(a, bytes) else a.tobytes() for a in arrays]
    sizes = np.array([len(p) for p in parts], np.int64).tobytes()
    return zstandard.compress(b"".join([sizes, *parts]), 1)


def _unpack(blobs: pa.ChunkedArray, *types: type) -> list[np.ndarray]:
    """The arrays of all blobs, each joined."""
    columns: list[list[np.ndarray]] = [[] for _ in types]
    for blob in blobs.to_pylist():
        raw = zstandard.decompress(blob)
        at = 8 * len(types)
        for column, kind, size in zip(columns, types, np.frombuffer(raw, np.int64, len(types)).tolist()):
            column.append(np.frombuffer(raw, kind, size // np.dtype(kind).itemsize, at))
            at += size
    return [np.concatenate(c) for c in columns]


def _compressed(texts: list[bytes]) -> dict[str, pa.Array]:
    """Texts as they are shuffled, at about half their size."""
    packer = zstandard.ZstdCompressor(level=1)
    return {"raw": pa.array([packer.compress(t) for t in texts], pa.binary())}


def _several(keys: np.ndarray, docs: np.ndarray, known: np.ndarray | None = None) -> np.ndarray:
    """Whether each key comes with more than one document, or with a row for which that is known."""
    out = np.zeros(len(keys), bool)
    if not len(keys):
        return out
    order = np.lexsort([docs, keys])
    k, d = keys[order], docs[order]
    begin = np.nonzero(np.append(True, k[1:] != k[:-1]))[0]
    end = np.append(begin[1:], len(k))
    several = d[begin] != d[end - 1]
    if known is not None:
        several |= np.logical_or.reduceat(known[order], begin)
    out[order] = np.repeat(several, end - begin)
    return out


def _order(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """File, row and doc_id of a batch; a null doc_id comes after all others."""
    return (batch.column(0).to_numpy(), batch.column(1).to_numpy(),
            batch.column(2).fill_null(LAST).to_numpy())


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(buckets, kind="stable")
    found, first = np.unique(buckets[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, first[1:]))


def _anchors(n_buckets: int):
    """Step 1: anchors by bucket; those already seen twice go anywhere, with a mark."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file, row, doc = _order(batch)
            found = [runs(t) for t in batch.column(3).to_pylist()]
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            table = np.concatenate(found)
            key, start = table[:, 0], table[:, 1].astype(np.int64)
            shared = _several(key, doc[owner])
            # One of the shared ones stays with its anchor to meet those of other batches.
            kept = ~shared
            kept[np.unique(key, return_index=True)[1]] = True
            bucket = np.where(kept, key % np.uint64(n_buckets), (start + row[owner]) % n_buckets).astype(np.int64)
            short = (key >> np.uint64(32)).astype(np.uint32)
            rows = [(b, _pack(short[i], file[owner[i]], row[owner[i]], doc[owner[i]], start[i],
                              (2 * kept[i] + shared[i]).astype(np.uint8))) for b, i in _by_bucket(bucket)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                              pa.array([r[1] for r in rows], pa.binary())], names=["bucket", "packed"])
    return run


def _shared(group: pa.Table) -> pa.Table:
    """Step 2: the places of anchors that several documents have, a row per document."""
    short, file, row, doc, start, mark = _unpack(group["packed"], np.uint32, np.int64, np.int64, np.int64,
                                                 np.int64, np.uint8)
    with_anchor = mark >= 2
    use = mark % 2 == 1
    use[with_anchor] = _several(short[with_anchor], doc[with_anchor], use[with_anchor])
    return _per_document(file[use], row[use], start[use][:, None], "starts")


def _heavy_anchors(texts: DataFrame) -> np.ndarray:
    """The anchors that have about HEAVY_RUNS runs or more.

    They are estimated, which is enough: the list decides where passages meet, not
    which of them are repeated.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [runs(t)[:, 0] for t in batch.column(0).to_pylist()]
            key, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], names=["key", "n"])

    starts = F.filter(F.sequence(F.lit(0), F.octet_length("raw"), F.lit(PIECE)),
                      lambda at: F.pmod(F.xxhash64(*POSITION, at), F.lit(SAMPLED)) == 0)
    pieces = F.transform(starts, lambda at: F.substring("raw", at + 1, F.lit(PIECE + LENGTH - 1)))
    heavy = (texts.select(F.explode(pieces)).mapInArrow(count, "key bigint, n bigint")
             .groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= HEAVY_RUNS / SAMPLED))
    return np.array([r["key"] for r in heavy.select("key").collect()], np.int64).view(np.uint64)


def _passages(n_buckets: int, heavy: np.ndarray):
    """Step 3, sending: the bytes of runs with shared anchors.

    The size sent with a run is its number of passages, negative if it is settled
    here, or 0 for one passage of a heavy anchor.  Only the first kind has bytes;
    the last has the two halves of its hash as key and content.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file, row, doc = _order(batch)
            texts, found = [zstandard.decompress(t) for t in batch.column(3).to_pylist()], []
            for text, starts in zip(texts, batch.column(4)):
                table = runs(text)
                found.append(table[np.isin(table[:, 1], np.asarray(starts.values).astype(np.uint64))])
            owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
            table = np.concatenate(found)
            key, start, n, content = table[:, 0], *table[:, 1:3].astype(np.int64).T, table[:, 3]
            order = np.lexsort([doc[owner], content])
            begin = np.nonzero(np.append(True, np.diff(content[order]) != 0))[0] if len(order) else np.zeros(0, int)
            first = np.repeat(doc[owner[order[begin]]], np.diff(np.append(begin, len(order))))
            settled = np.zeros(len(order), bool)
            settled[order] = doc[owner[order]] > first
            size = np.where(settled, -n, n)
            single = ~settled & np.isin(key, heavy)
            if single.any():
                parts = _single_passages(texts, doc, owner[single], start[single], n[single])
                key, content, owner, start, size = (
                    np.concatenate([a[~single], b]) for a, b in zip((key, content, owner, start, size), parts))
            bucket = np.where(size < 0, start + row[owner], (key % np.uint64(n_buckets)).astype(np.int64)) % n_buckets
            rows = []
            for b, i in _by_bucket(bucket):
                cut = b"".join([texts[o][s:s + m + LENGTH - 1] for o, s, m in
                                zip(owner[i].tolist(), start[i].tolist(), size[i].tolist()) if m > 0])
                rows.append((b, _pack(key[i], content[i], file[owner[i]], row[owner[i]], doc[owner[i]], start[i],
                                      size[i].astype(np.int8), cut)))
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                              pa.array([r[1] for r in rows], pa.binary())], names=["bucket", "packed"])
    return run


def repeated(suffixes: list[np.ndarray], docs: np.ndarray) -> np.ndarray:
    """Whether each suffix's longest previous factor reaches a whole passage.

    suffixes are the passages' bytes as big-endian words, first word first.  The longest
    match in a smaller document starts at the previous or at the next smaller position:
    the nearest place before or after a suffix, in suffix order, that belongs to a smaller
    document.  Equal passages are ordered by document, so the next smaller position lies
    beyond them and agrees in less than a passage; the previous one decides.
    """
    order = np.lexsort([docs, *suffixes[::-1]])
    at = np.arange(len(order))
    agrees = np.ones(max(len(order) - 1, 0), bool)  # with the suffix before, in a whole passage
    for word in suffixes:
        agrees &= word[order[1:]] == word[order[:-1]]
    new_passage = np.append(True, ~agrees)[:len(order)]
    new_document = new_passage | np.append(True, docs[order[1:]] != docs[order[:-1]])[:len(order)]
    first_equal = np.maximum.accumulate(np.where(new_passage, at, 0))
    previous_smaller = np.maximum.accumulate(np.where(new_document, at, 0)) - 1
    out = np.zeros(len(order), bool)
    out[order] = previous_smaller >= first_equal
    return out


def _pieces(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def _single_passages(texts: list[bytes], doc: np.ndarray, owner: np.ndarray, start: np.ndarray,
                     n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Key, content, owner, start and size of the runs' passages, each on its own.

    Those that an earlier document of the batch has are settled; neighbours among them stay together.
    """
    run, place = np.repeat(np.arange(len(n)), n), _pieces(start, n)
    owner = owner[run]
    digests = b"".join([xxhash.xxh3_128_digest(texts[o][s:s + LENGTH]) for o, s in zip(owner.tolist(), place.tolist())])
    key, content = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
    settled = repeated([key, content], doc[owner])
    first = np.nonzero(np.append(True, (np.diff(run) != 0) | ~(settled[1:] & settled[:-1])))[0]
    size = np.where(settled[first], -np.diff(np.append(first, len(run))), 0)
    return key[first], content[first], owner[first], place[first], size


def _marked(group: pa.Table) -> pa.Table:
    """Step 3, sorting: the byte ranges that repeat earlier documents, a row per document."""
    key, content, file, row, doc, start, n, text = _unpack(
        group["packed"], np.uint64, np.uint64, np.int64, np.int64, np.int64, np.int64, np.int8, np.uint8)
    n = n.astype(np.int64)
    settled, single = n < 0, n == 0
    length = np.where(n > 0, n + LENGTH - 1, 0)
    at, n = np.cumsum(length) - length, np.maximum(np.abs(n), 1)
    # Runs that an earlier document has as a whole need no sorting, nor do single passages.
    waiting = np.nonzero(~settled)[0]
    settled[waiting[repeated([key[waiting], content[waiting]], doc[waiting])]] = True
    waiting = np.nonzero(~settled & ~single)[0]
    waiting = waiting[_several(key[waiting], doc[waiting])]
    n_open, length = n[waiting], length[waiting]
    word, size = text[_pieces(at[waiting], length)].astype(np.uint64), 1
    while size < 8:
        word, size = word[:-size] << np.uint64(8 * size) | word[size:], 2 * size
    places = _pieces(np.cumsum(length) - length, n_open)
    which, inside = np.repeat(waiting, n_open), _pieces(np.zeros(len(waiting), int), n_open)
    hit = repeated([word[places + i] for i in (*range(0, LENGTH - 8, 8), LENGTH - 8)], doc[which])
    which, inside = which[hit], inside[hit]
    first = np.nonzero(np.append(True, (np.diff(which) != 0) | (np.diff(inside) != 1)))[0][:len(which)]
    last = np.append(first[1:], len(which))[:len(first)] - 1
    done = np.nonzero(settled)[0]
    run = np.concatenate([which[first], done])
    begin = start[run] + np.concatenate([inside[first], np.zeros(len(done), int)])
    end = start[run] + np.concatenate([inside[last], n[done] - 1]) + LENGTH
    return _per_document(file[run], row[run], np.column_stack([begin, end]), "ranges")


def _per_document(file: np.ndarray, row: np.ndarray, values: np.ndarray, name: str) -> pa.Table:
    """The values (one or more a place) of each document as one array."""
    order = np.lexsort([values[:, 0], row, file])
    file, row = file[order], row[order]
    first = np.nonzero(np.append(True, (np.diff(file) != 0) | (np.diff(row) != 0)))[0][:len(row)]
    offsets = np.append(first, len(row)) * values.shape[1]
    lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values[order].ravel()))
    return pa.table({POSITION[0]: file[first], POSITION[1]: row[first], name: lists})


def cut(text: bytes, ranges: np.ndarray) -> tuple[bytes, int]:
    """text without the ranges (rows of start and end), and the number of separate pieces taken out."""
    if not len(ranges):
        return text, 0
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    reach = np.maximum.accumulate(ranges[:, 1])
    first = np.nonzero(np.append(True, ranges[1:, 0] > reach[:-1]))[0]
    begin, end = ranges[first, 0].tolist(), reach[np.append(first[1:], len(ranges)) - 1].tolist()
    return b"".join(text[a:b] for a, b in zip([0, *end], [*begin, len(text)])), len(first)


def remove_repeats(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """carry..., n_bytes, n_removed, n_spans, kept: every document without repeated passages.

    docs has doc_id (bigint) and text.  A byte is removed if it lies in a passage
    of LENGTH bytes that also starts in a document with a smaller doc_id; ranges
    may overlap.  kept holds the UTF-8 bytes that are left.  Null texts are empty,
    documents with equal doc_ids do not remove each other's passages, and a null
    doc_id counts as the largest.
    """
    ship_package(docs.sparkSession)
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = positioned(docs)
    texts = placed.select(*POSITION, "doc_id", raw.alias("raw"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(8, -(-total // BUCKET_BYTES))
    packed = "bucket bigint, packed binary"
    places = f"{POSITION[0]} bigint, {POSITION[1]} bigint"

    shared = (texts.mapInArrow(_anchors(n_buckets), packed).groupBy("bucket")
              .applyInArrow(_shared, f"{places}, starts array<bigint>")
              .groupBy(*POSITION).agg(F.flatten(F.collect_list("starts")).alias("starts")))
    # Used twice in one plan, so the texts are shuffled once.
    packed_texts = map_texts(placed, list(dict.fromkeys([*carry, "doc_id", *POSITION])), "raw binary", _compressed)
    marked = (packed_texts.join(shared, list(POSITION)).select(*POSITION, "doc_id", "raw", "starts")
              .mapInArrow(_passages(4 * n_buckets, _heavy_anchors(texts)), packed).groupBy("bucket")
              .applyInArrow(_marked, f"{places}, ranges array<bigint>")
              .groupBy(*POSITION).agg(F.flatten(F.collect_list("ranges")).alias("ranges")))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [zstandard.decompress(t) for t in batch.column(len(carry)).to_pylist()]
            left, pieces = [], []
            lists = batch.column(len(carry) + 1)
            values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
            for text, a, b in zip(texts, ends, ends[1:]):
                rest, n = cut(text, values[a:b].reshape(-1, 2))
                left.append(rest)
                pieces.append(n)
            sizes = np.array([len(t) for t in texts], np.int64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(carry)], pa.array(sizes),
                 pa.array(sizes - np.array([len(t) for t in left], np.int64)), pa.array(pieces, pa.int64()),
                 pa.array(left, pa.binary())],
                names=[*carry, "n_bytes", "n_removed", "n_spans", "kept"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*carry).schema.fields)
    whole = packed_texts.join(marked, list(POSITION), "left")
    ranges = F.coalesce("ranges", F.array().cast("array<bigint>"))
    return whole.select(*carry, "raw", ranges).mapInArrow(
        finish, f"{fields}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
