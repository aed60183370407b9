"""Phrases whose words keep company, found by the fingerprints of word sequences.

A text is read as an array of bytes.  Sums over its bytes, each times a power of a
base, give the polynomial fingerprint of any word sequence from two entries of the
array (Rabin-Karp), so all sequences of a length are fingerprinted at once and no
string is made.  Sequences are counted by fingerprint, short ones first: a longer one
is counted only where the shorter ones inside it are frequent.

What is frequent is marked in a bit map of fixed size.  A mark may stand for several
fingerprints, which costs time but changes no result: the last pass reads the texts
again, compares every marked sequence byte by byte with another occurrence of its
fingerprint, and counts by the words themselves.  Only there phrases become strings.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castgraph.functions.joins import bounded_broadcast
from castgraph.llm.rows import stored
from castgraph.session import ship_package

BREAK = re.compile(rb"[.,;:!?\n-\r]")
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\v\f\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
GAP, END = ord(" "), ord("\n")

CHUNK = 1 << 19  # bytes of text; a few times as many are fingerprinted together
TASK_PHRASES = 200_000  # different phrases that a task counts before it sends them on
MAP_BITS = 26
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the base and of its inverse, modulo 2**64."""
    def series(factor: int) -> np.ndarray:
        out = np.full(size, factor, np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return series(BASE), series(INVERSE)


class Sequences:
    """The word sequences of a text of one language."""

    def __init__(self, text: bytes, lang: str):
        text = np.frombuffer(text.translate(FOLD), np.uint8)
        again = np.zeros(len(text), bool)
        again[1:] = (text[1:] == GAP) & (text[:-1] == GAP)
        self.text = text[~again]
        inside = np.zeros(len(self.text) + 2, np.int8)
        inside[1:-1] = (self.text != GAP) & (self.text != END)
        edges = np.diff(inside)
        self.start, self.end = np.nonzero(edges == 1)[0], np.nonzero(edges == -1)[0]
        self.piece = np.cumsum(self.text == END)[self.start] if len(self.start) else self.start
        self.up, down = _powers(1 << max(len(self.text) - 1, 3 * CHUNK).bit_length())
        self.sums = np.zeros(len(self.text) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[self.text] * down[:len(self.text)], out=self.sums[1:])
        self.salt = np.uint64(xxhash.xxh64_intdigest(lang.encode()))

    def fingerprints(self, at: np.ndarray, n: int) -> np.ndarray:
        """Fingerprints of the sequences of n words that begin at these words; n = 0 stands for any word."""
        start = self.start[at]
        end = self.end[at + n - 1] if n else start
        found = (self.sums[end] - self.sums[start]) * self.up[start] + self.salt
        for shift in (32, 29):
            found = (found ^ (found >> np.uint64(shift))) * np.uint64(0xBF58476D1CE4E5B9)
        return found ^ (found >> np.uint64(32))

    def places(self, n: int) -> np.ndarray:
        """The words at which n words of one piece begin."""
        last = max(len(self.start) - max(n, 1) + 1, 0)
        return np.nonzero(self.piece[:last] == self.piece[len(self.piece) - last:])[0]

    def words(self, at: int, n: int) -> bytes:
        return self.text[self.start[at]:self.end[at + n - 1]].tobytes() if n else b""


def _parts(text: bytes) -> Iterator[bytes]:
    """text in parts of about CHUNK bytes, cut where a piece ends."""
    at = 0
    while len(text) - at > CHUNK and (found := BREAK.search(text, at + CHUNK)):
        yield text[at:found.end()]
        at = found.end()
    yield text[at:]


def _sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Sequences]]:
    """The texts of each language, some together; a line end between two keeps them apart."""
    waiting, size = defaultdict(list), 0
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for part in _parts(text.as_py()):
                waiting[lang].append(part)
                size += len(part)
                if size > 2 * CHUNK:  # below 4 * CHUNK, but for a longer piece
                    yield from ((k, Sequences(b"\n".join(v), k)) for k, v in waiting.items())
                    waiting, size = defaultdict(list), 0
    yield from ((k, Sequences(b"\n".join(v), k)) for k, v in waiting.items())


def _marked(bits: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    place = (fingerprints >> np.uint64(64 - MAP_BITS)).astype(np.int64)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _candidates(s: Sequences, n: int, bits: np.ndarray | None, inner: int) -> np.ndarray:
    """Where n words begin of which all sequences of inner words are marked."""
    at = s.places(n)
    if bits is None:
        return at
    frequent = np.zeros(len(s.start), bool)
    inside = s.places(inner)
    frequent[inside] = _marked(bits, s.fingerprints(inside, inner))
    for offset in range(n - inner + 1):
        at = at[frequent[at + offset]]
    return at


def _bit_map(frequent: DataFrame) -> np.ndarray:
    """The marks of all these fingerprints: 2**MAP_BITS bits, however many there are."""
    place = F.shiftrightunsigned("fingerprint", 64 - MAP_BITS) + 1  # these functions count from 1
    parts = (frequent.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    out = np.zeros(1 << MAP_BITS - 3, np.uint8)
    for row in parts:
        part = np.frombuffer(row["bits"], np.uint8)
        out[(row["part"] - 1) * len(part):][:len(part)] = part
    return out


def _counted(texts: DataFrame, least: int, sizes: range, bits: np.ndarray | None, inner: int) -> DataFrame:
    """fingerprint, n: the sequences of these sizes that occur at least so often."""
    known = texts.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, s in _sequences(batches):
            found = [s.fingerprints(_candidates(s, n, known.value, inner), n) for n in sizes]
            values, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)],
                                             names=["fingerprint", "n"])

    counts = texts.mapInArrow(run, "fingerprint bigint, n bigint").groupBy("fingerprint").agg(F.sum("n").alias("n"))
    return stored(counts.where(F.col("n") >= least), "fingerprints")


def _spelled(s: Sequences, at: np.ndarray, n: int, fingerprints: np.ndarray) -> Iterator[tuple[bytes, int]]:
    """The words of these sequences and how often they occur; equal fingerprints are compared with the text."""
    if not len(at) or not n:
        yield from [(b"", len(at))] if len(at) else []
        return
    order = np.argsort(fingerprints, kind="stable")
    at, fingerprints = at[order], fingerprints[order]
    begin = np.nonzero(np.append(True, fingerprints[1:] != fingerprints[:-1]))[0]
    count = np.diff(np.append(begin, len(at)))
    start = s.start[at].astype(np.int32)
    size = (s.end[at + n - 1] - s.start[at]).astype(np.int32)
    first = np.repeat(begin, count)
    differs = size != size[first]
    # The bytes of all sequences beside those of the first one of their fingerprint.
    shared = np.minimum(size, size[first])
    begins = (np.cumsum(shared) - shared).astype(np.int32)
    offset = np.arange(shared.sum(), dtype=np.int32)
    unequal = (s.text[np.repeat(start - begins, shared) + offset] != s.text[np.repeat(start[first] - begins, shared) + offset])
    differs |= np.logical_or.reduceat(unequal, begins)
    mixed = np.logical_or.reduceat(differs, begin)
    for b, c, several in zip(begin.tolist(), count.tolist(), mixed.tolist()):
        if several:
            yield from Counter(s.words(i, n) for i in at[b:b + c]).items()
        else:
            yield s.words(at[b], n), c


def phrase_counts(docs: DataFrame, least: int, longest: int) -> DataFrame:
    """lang, phrase, words, n: every sequence of up to longest words that occurs at least so often.

    docs has text and lang.  Words are joined by one space.  The empty phrase counts
    all words of its language.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    single = _counted(texts, least, range(0, 2), None, 0)
    pairs = _counted(texts, least, range(2, 3), _bit_map(single), 1)
    frequent = single.union(pairs)
    if longest > 2:
        frequent = frequent.union(_counted(texts, least, range(3, longest + 1), _bit_map(pairs), 2))
    marks = docs.sparkSession.sparkContext.broadcast(_bit_map(frequent))

    def frequent_words(lang: str, s: Sequences) -> Iterator[tuple[tuple[str, bytes, int], int]]:
        open_at = s.places(0)
        for n in range(longest + 1):
            if n > 1:  # both shorter sequences inside have to be marked too
                both = np.zeros(len(s.start) + 1, bool)
                both[open_at] = True
                at = s.places(n)
                open_at = at[both[at] & both[at + 1]]
            found = s.fingerprints(open_at, n)
            use = _marked(marks.value, found)
            for words, count in _spelled(s, open_at[use], n, found[use]):
                yield (lang, words, n), count
            open_at = open_at[use] if n else open_at

    def batch(counts: Counter) -> pa.RecordBatch:
        lang, phrase, words = zip(*counts)
        return pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.string()), pa.array(phrase, pa.binary()).cast(pa.string()), pa.array(words, pa.int32()),
             pa.array(counts.values(), pa.int64())], names=["lang", "phrase", "words", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for lang, s in _sequences(batches):
            for key, count in frequent_words(lang, s):
                counts[key] += count
            if len(counts) > TASK_PHRASES:
                yield batch(counts)
                counts.clear()
        if counts:
            yield batch(counts)

    # Every task sends each frequent phrase once, so a few long tasks send far less than one per part of a file.
    tasks = 2 * docs.sparkSession.sparkContext.defaultParallelism
    spelled = texts.coalesce(tasks).mapInArrow(run, "lang string, phrase string, words int, n bigint")
    return spelled.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the phrases of each language whose words belong together most.

    docs has text and lang; null texts are empty, a null lang is 'und'.  Texts are read
    without regard to the case of A-Z; phrases end at punctuation and line ends.  A
    phrase of 2 to longest words occurs a times, at least `least`; it is cut in two where
    its parts, which occur l and r times, belong together least: score is 1000 * a * n
    / (l * r), rounded down, with n words in the language.  A phrase that never occurs
    outside a certain longer one is left out.  The first `top` phrases of each language
    by score stay, ties by a and then by their bytes.  An empty table gives no rows.
    """
    counts = stored(phrase_counts(docs, least, longest), "phrases")
    totals = counts.where("words = 0").select("lang", F.col("n").alias("total"))
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))
    split = F.split("phrase", " ")

    def joined(start, length):
        return F.array_join(F.slice(split, start, length), " ")

    # A longer phrase and the two in it that are one word shorter: if a phrase always lies in a longer one, then in one of these.
    inner = F.explode(F.array(joined(F.lit(1), F.col("words") - 1), joined(F.lit(2), F.col("words") - 1)))
    around = phrases.where("words > 2").select("lang", inner.alias("phrase"), "a")
    around = around.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = (phrases.join(around, ["lang", "phrase"], "left")
           .where(F.coalesce(F.col("longer") < F.col("a"), F.lit(True))).drop("longer"))

    cut = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cut = cut.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"),
                     joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])

    score = F.expr("(cast(1000 * a as decimal(19,0)) * cast(total as decimal(19,0)))"
                   " div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    scored = cut.join(bounded_broadcast(totals, totals.count()), "lang").select("lang", "phrase", "a", "k", "l", "r", "total", score.alias("score"))
    weakest = scored.groupBy("lang", "phrase", "a", "total").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (weakest.withColumn("rank", F.row_number().over(best).cast("bigint")).where(F.col("rank") <= top)
            .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", F.col("total").alias("n"), "cut.score"))
