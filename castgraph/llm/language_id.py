"""Language identification with interpolated Kneser-Ney character models.

One model a language gives the probability of each letter after the three before
it.  A text goes to the language whose model needs the fewest bits per letter.
All languages share one table per order: a sorted array of n-gram hashes with the
log-probability in every language, so a letter costs one search for all of them.
All n-grams of the texts are in these tables.  Where they are too many to be held at
once, they are cut into parts by the letter before the last, and each part scores the
places that belong to it.

A prediction is accepted only if the text is about as likely per letter as texts
of that language are; the limit comes from documents kept out of the counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castgraph.llm.rows import POSITION, positioned, stored
from castgraph.llm.words import map_texts
from castgraph.session import ship_package

ORDER = 4
UNKNOWN = "und"
BLOCK = 1 << 18
# A difference in mean log-probability counts as if seen on so many letters.
EVIDENCE = 20
TASK_GRAMS = 500_000  # different n-grams that a task counts before it sends them on
PART_CELLS = 12_000_000  # n-grams times languages that are held in memory at once
# A language with so many documents can spare a tenth of them for its limit.
SPARE_FROM = 50
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)

_letters: list[np.ndarray] = []


def letter_codes(text: str) -> np.ndarray:
    """Code points of the text in lower case, 0 for everything but letters."""
    if not _letters:
        _letters.append(np.array([chr(i).isalpha() for i in range(0x110000)]))
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(_letters[0][codes], codes, 0).astype(np.uint64)


def joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All letter codes, each text led in by blanks, and the text that each belongs to."""
    lead = np.zeros(ORDER - 1, np.uint64)
    parts = [np.concatenate([lead, letter_codes(t)]) for t in texts]
    return np.concatenate(parts), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def hashes(grams: np.ndarray) -> np.ndarray:
    """Hash of each row of codes; the last code always has the same multiplier."""
    if not grams.shape[1]:
        return np.zeros(len(grams), np.uint64)
    return (grams[:, ::-1] * MULTIPLIERS[:grams.shape[1]]).sum(1, dtype=np.uint64)


def window(codes: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n codes up to each end."""
    out = codes[ends] * MULTIPLIERS[0]
    for i in range(1, n):
        out += codes[ends - i] * MULTIPLIERS[i]
    return out


def counted_places(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Where the letters of joined texts are, and the first place after each word."""
    return np.nonzero((codes[1:] | codes[:-1]) * (owner[1:] == owner[:-1]))[0] + 1


class SortedHashes:
    """A sorted array of hashes; their leading bits say where a search begins."""

    BITS = 18

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, np.uint64(2**64 - 1))
        starts = np.arange(1 << self.BITS, dtype=np.uint64) << np.uint64(64 - self.BITS)
        self.first = np.searchsorted(keys, starts).astype(np.int32)

    def place(self, wanted: np.ndarray) -> np.ndarray:
        """Index of each wanted hash, -1 if missing."""
        at = self.first[wanted >> np.uint64(64 - self.BITS)]
        below = np.nonzero(self.keys[at] < wanted)[0]
        while len(below):
            at[below] += 1
            below = below[self.keys[at[below]] < wanted[below]]
        return np.where(self.keys[at] == wanted, at, -1)


def _with_zeros(rows: np.ndarray) -> np.ndarray:
    """rows and one of zeros behind them, which index -1 gives."""
    return np.vstack([rows, np.zeros(rows.shape[1])]).astype(np.float32)


@dataclass
class Tables:
    """The n-grams whose letter before the last falls to this part, and what they need of the shorter ones."""

    languages: list[str]
    grams: list[SortedHashes]     # by order, from 1
    chances: list[np.ndarray]     # log-probability of each gram by language
    contexts: list[SortedHashes]  # what stands before the last letter, by order
    backoff: list[np.ndarray]     # log of the share that each context leaves to the next shorter order
    part: int = 0
    parts: int = 1

    def chance(self, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log-probability by language of the codes at ends."""
        at = self.grams[-1].place(window(codes, ends, ORDER))
        out = self.chances[-1][at]
        rest = np.nonzero(at < 0)[0]
        for n in range(ORDER - 1, 0, -1):
            before = self.contexts[n].place(window(codes, ends[rest] - 1, n))
            at = self.grams[n - 1].place(window(codes, ends[rest], n))
            out[rest] += self.backoff[n][before] + self.chances[n - 1][at]
            rest = rest[at < 0]
        out[rest] += self.backoff[0][0]  # a letter that no language has
        return out

    def sums(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-probability by text and language over the places of this part, their number, and all letters of each text.

        Letters count, and the first place after a word.
        """
        codes, owner = joined(texts)
        total, counted = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        ends = counted_places(codes, owner)
        if self.parts > 1:
            before = codes[ends - 1]
            ends = ends[np.where(before == 0, 0x20, before) % self.parts == self.part]
        for a in range(0, len(ends), BLOCK):
            part = ends[a:a + BLOCK]
            whose, first, n = np.unique(owner[part], return_index=True, return_counts=True)
            total[whose] += np.add.reduceat(self.chance(codes, part), first, axis=0)
            counted[whose] += n
        return total, counted, np.bincount(owner[codes > 0], minlength=len(texts))


@dataclass
class Model:
    languages: list[str]
    limits: np.ndarray               # least accepted mean log-probability by language
    parts: int
    tables: Callable[[int], Tables]  # the tables of a part


@dataclass
class Whole:
    """What the tables of a part need to know of all n-grams."""

    languages: list[str]
    rare: dict[int, np.ndarray]  # by order: how many n-grams count once and twice in each language
    letters: pd.DataFrame        # language, gram, n: behind how many different letters each letter stands


def _codes(grams: pd.Series, size: int) -> np.ndarray:
    """The codes of strings of so many letters, a row each."""
    codes = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32).reshape(-1, size).astype(np.uint64)
    return np.where(codes == 0x20, 0, codes)


def build(counts: pd.DataFrame, whole: Whole | None = None) -> Tables:
    """The tables of counts: language, gram (ORDER letters, blanks as spaces) and n.

    If these are a part of all n-grams, whole says what the part does not show.
    """
    languages = whole.languages if whole else sorted(counts["language"].unique())
    number = {x: i for i, x in enumerate(languages)}
    which = counts["language"].map(number).to_numpy(int)
    full = _codes(counts["gram"], ORDER)
    letters = np.append(_codes(whole.letters["gram"], 1), 0) if whole else full
    alphabet = max(len(np.unique(letters)), 2)
    model = Tables(languages, [], [], [], [])
    lower = np.full((1, len(languages)), 1 / alphabet)
    for n in range(1, ORDER + 1):
        # The longest order counts occurrences, the others what different letters stand before.
        longer = full[:, ORDER - min(n + 1, ORDER):]
        rows = np.column_stack([which.astype(np.uint64), hashes(longer)])
        _, first, back = np.unique(rows, axis=0, return_index=True, return_inverse=True)
        seen = np.bincount(back.ravel(), counts["n"]) if n == ORDER else np.ones(len(first))
        gram, language = full[first][:, ORDER - n:], which[first]
        if whole and n == 1:
            gram, language = _codes(whole.letters["gram"], 1), whole.letters["language"].map(number).to_numpy(int)
            seen = whole.letters["n"].to_numpy()
        keys, example, place = np.unique(hashes(gram), return_index=True, return_inverse=True)
        before_keys, before = np.unique(hashes(gram[:, :-1]), return_inverse=True)
        count = np.zeros((len(keys), len(languages)))
        np.add.at(count, (place, language), seen)
        context = np.zeros(len(keys), int)
        context[place] = before
        total = np.zeros((len(before_keys), len(languages)))
        kinds = total.copy()
        np.add.at(total, context, count)
        np.add.at(kinds, context, count > 0)
        once, twice = whole.rare[n] if whole else ((count == 1).sum(0), (count == 2).sum(0))
        discount = np.clip((once + 0.5) / (once + 2 * twice + 1), 0.1, 0.9)
        left = np.where(total > 0, discount * kinds / np.maximum(total, 1), 1.0)
        if n > 1:
            lower = np.exp(model.chances[-1])[model.grams[-1].place(hashes(gram[example][:, 1:]))]
        chance = np.maximum(count - discount, 0) / np.maximum(total[context], 1) + left[context] * lower
        model.grams.append(SortedHashes(keys))
        model.chances.append(_with_zeros(np.log(chance)))
        model.contexts.append(SortedHashes(before_keys))
        model.backoff.append(_with_zeros(np.log(left if n > 1 else left / alphabet)))
    return model


def labelled(docs: DataFrame, limit_documents: int) -> DataFrame:
    """lang, text, kept_out of all documents that have both.

    About limit_documents of each language, but at most a tenth, are kept out of the
    counts where a language has documents to spare.  They are picked by a hash of id and
    text, so those without an id are spread too.
    """
    known = docs.where("text is not null and lang is not null").select("doc_id", "lang", "text")
    sizes = stored(known.groupBy("lang").agg(F.count("*").alias("n")), "language_sizes")
    share = F.least(F.lit(0.1), F.lit(float(limit_documents)) / F.col("n"))
    picked = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share * 1_000_000
    return known.join(F.broadcast(sizes), "lang").select(
        "lang", "text", (picked & (F.col("n") >= SPARE_FROM)).alias("kept_out"))


Tally = tuple[np.ndarray, np.ndarray, np.ndarray]  # different hashes, their ORDER codes, how often each occurs


def tallies(texts: list[str]) -> Iterator[Tally]:
    """The n-grams of the texts, some BLOCK letters at a time."""
    begin = size = 0
    for i, text in enumerate(texts, 1):
        size += len(text)
        if size < BLOCK and i < len(texts):
            continue
        codes, owner = joined(texts[begin:i])
        ends = counted_places(codes, owner)
        for a in range(0, len(ends), BLOCK):
            part = ends[a:a + BLOCK]
            keys, first, n = np.unique(window(codes, part, ORDER), return_index=True, return_counts=True)
            yield keys, codes[part[first][:, None] + np.arange(1 - ORDER, 1)].astype(np.uint32), n
        begin, size = i, 0


def summed(parts: list[Tally]) -> Tally:
    keys, grams, n = (np.concatenate(x) for x in zip(*parts))
    keys, first, back = np.unique(keys, return_index=True, return_inverse=True)
    return keys, grams[first], np.bincount(back, n, len(keys)).astype(np.int64)


def gram_counts(docs: DataFrame) -> DataFrame:
    """language, gram, n: how often all texts of each language have each n-gram; docs has lang and text."""
    ship_package(docs.sparkSession)

    def sent(language: str, parts: list[Tally]) -> pa.RecordBatch:
        _, grams, n = summed(parts)
        flat = np.where(grams == 0, 0x20, grams).astype(np.uint32).tobytes().decode("utf-32-le")
        return pa.RecordBatch.from_arrays(
            [pa.array([language] * len(n), pa.string()), pa.array([flat[i:i + ORDER] for i in range(0, len(flat), ORDER)], pa.string()),
             pa.array(n)], names=["language", "gram", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[Tally]] = {}
        for batch in batches:
            texts: dict[str, list[str]] = {}
            for language, text in zip(*(c.to_pylist() for c in batch.columns)):
                texts.setdefault(language, []).append(text)
            for language, own in texts.items():
                for tally in tallies(own):
                    parts = held.setdefault(language, [])
                    parts.append(tally)
                    if len(parts) > 8:
                        held[language] = [summed(parts)]
                        if len(held[language][0][0]) >= TASK_GRAMS:
                            yield sent(language, held.pop(language))
        for language, parts in held.items():
            yield sent(language, parts)

    return (docs.select("lang", "text").mapInArrow(run, "language string, gram string, n bigint")
            .groupBy("language", "gram").agg(F.sum("n").alias("n")))


def in_part(counts: DataFrame, part: int, parts: int) -> DataFrame:
    """The n-grams that belong to a part, by their letter before the last; each belongs to one."""
    return counts.where(F.ascii(F.substring("gram", ORDER - 1, 1)) % parts == part)


def whole_of(counts: DataFrame, languages: list[str]) -> Whole:
    """The facts about all n-grams that every part needs."""
    rare, level = {}, counts
    for n in range(ORDER, 0, -1):
        if n < ORDER:  # shorter ones count what different letters they stand behind
            level = stored(level.groupBy("language", F.substring("gram", 2, n).alias("gram")).agg(F.count("*").alias("n")), "shorter_grams")
        found = {r["language"]: r for r in level.groupBy("language").agg(
            F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice")).collect()}
        rare[n] = np.array([[found[x][c] for x in languages] for c in ("once", "twice")])
    return Whole(languages, rare, level.orderBy("language", "gram").toPandas())


def model_of(counts: DataFrame) -> Model:
    """The model of all n-grams of counts (language, gram, n; a written table), without limits."""
    sizes = {r["language"]: r["grams"] for r in counts.groupBy("language").agg(F.count("*").alias("grams")).collect()}
    languages = sorted(sizes)
    parts = max(-(-sum(sizes.values()) * len(languages) // PART_CELLS), 1)
    whole = whole_of(counts, languages) if parts > 1 else None

    def tables(part: int) -> Tables:
        own = build(in_part(counts, part, parts).orderBy("language", "gram").toPandas(), whole)
        own.part, own.parts = part, parts
        return own

    return Model(languages, np.full(len(languages), -np.inf), parts, cache(tables) if parts == 1 else tables)


def train(docs: DataFrame, limit_documents: int = 200, accepted_share: float = 0.99) -> Model:
    """Fit the models on all documents with text and lang; rows lacking either are left out.

    All of them give the counts but for about limit_documents of each language, which give
    the limits that accept accepted_share of a language's texts; a language with few
    documents has no limit.
    """
    known = labelled(docs, limit_documents)
    model = model_of(stored(gram_counts(known.where("not kept_out")), "gram_counts"))
    if model.languages:
        checked = _scored(known.where("kept_out"), model, ["lang"]).where("lang_pred = lang")
        limits = {r["lang"]: r["least"] for r in checked.groupBy("lang").agg(
            F.percentile("mean", 1 - accepted_share).alias("least")).collect()}
        model.limits = np.array([limits.get(x, -np.inf) for x in model.languages])
    return model


PREDICTED = "lang_pred string, score double, accepted boolean, mean double"


def _sums(tables: Tables, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tables.sums of all texts, some at a time."""
    found, batch = [(np.zeros((0, len(tables.languages))), np.zeros(0), np.zeros(0))], []
    for i, text in enumerate(texts):
        batch.append(text.decode("utf-8", "replace"))
        if i == len(texts) - 1 or len(batch[-1]) > BLOCK or len(batch) == 64:
            found.append(tables.sums(batch))
            batch = []
    total, counted, letters = (np.concatenate(x) for x in zip(*found))
    return total, counted, letters


def _decided(languages: list[str], limits: np.ndarray, total: np.ndarray, counted: np.ndarray,
             letters: np.ndarray) -> dict[str, pa.Array]:
    """The columns of PREDICTED from the sums over all places of each text."""
    names, mean = np.array([*languages, UNKNOWN], object), total / np.maximum(counted, 1)[:, None]
    none = (letters == 0) | (len(languages) == 0)
    if languages:
        best = mean.argmax(1)
        top = mean[np.arange(len(mean)), best]
        sure = 1 / np.exp(EVIDENCE * (mean - top[:, None])).sum(1)
        good = top >= limits[best]
    else:
        best, top, sure, good = np.zeros(len(mean), int), letters * 0, letters * 0, letters < 0
    return {"lang_pred": pa.array(names[np.where(none, len(names) - 1, best)], pa.string()),
            "score": pa.array(np.where(none, 0.0, sure)),
            "accepted": pa.array(good & ~none),
            "mean": pa.array(np.where(none, 0.0, top))}


def _scored(docs: DataFrame, model: Model, carry: list[str]) -> DataFrame:
    languages, limits = model.languages, model.limits
    if model.parts > 1:
        return _scored_by_part(docs, model, carry)
    shared = docs.sparkSession.sparkContext.broadcast(model.tables(0))
    return map_texts(docs, carry, PREDICTED, lambda texts: _decided(languages, limits, *_sums(shared.value, texts)))


def _scored_by_part(docs: DataFrame, model: Model, carry: list[str]) -> DataFrame:
    """_scored with one part of the n-grams in memory after the other; the sums of each text add up."""
    languages, limits, rows, sums = model.languages, model.limits, positioned(docs), []
    for part in range(model.parts):
        shared = docs.sparkSession.sparkContext.broadcast(model.tables(part))

        def work(texts: list[bytes], shared=shared) -> dict[str, pa.Array]:
            total, counted, letters = _sums(shared.value, texts)
            return {"total": pa.array(list(total), pa.list_(pa.float64())), "counted": pa.array(counted),
                    "letters": pa.array(letters.astype(float))}

        sums.append(stored(map_texts(rows, POSITION, "total array<double>, counted double, letters double", work), "letter_sums"))
        shared.destroy()
    whole = reduce(DataFrame.union, sums).groupBy(*POSITION).agg(
        F.array(*(F.sum(F.col("total")[i]) for i in range(len(languages)))).alias("__total"),
        F.sum("counted").alias("__counted"), F.max("letters").alias("__letters"))
    given = rows.select(*POSITION, *carry).join(whole, list(POSITION)).select(*carry, "__total", "__counted", "__letters")

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, counted, letters = batch.columns[len(carry):]
            new = _decided(languages, limits, total.flatten().to_numpy().reshape(-1, len(languages)),
                           counted.to_numpy(), letters.to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(carry)], *new.values()], names=[*carry, *new])

    return given.mapInArrow(decide, StructType(given.schema.fields[:len(carry)] + StructType.fromDDL(PREDICTED).fields))


def predict(docs: DataFrame, model: Model, carry: list[str]) -> DataFrame:
    """carry..., lang_pred, score, accepted for the whole text of every document.

    A null text or one without letters is UNKNOWN with score 0.  accepted is
    false where the text is unlike the language it is closest to.
    """
    return _scored(docs, model, carry).drop("mean")
