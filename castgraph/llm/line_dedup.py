"""Finding lines that nearly equal an earlier line: a deletion-neighbourhood join.

Two lines are near when one word changed, added or left out turns one into the
other, and the longer has at least LEAST_WORDS words.  Leaving out one word of a
line in every way gives its variants.  Lines that differ in a changed word share
the variant without it, made at the same place; a line with one word more has the
shorter line among its variants.  So near lines meet where variants are equal, and
there each line need only be compared with the earliest.  Lines made from one
template may all share a variant; of those that lack the same word only the
earliest of each batch is sent to where variants meet, and the others are paired
with it at once.

Equal lines are merged first, and most others need no variants: near lines agree in
the words of their first half or of their second, so lines whose halves nobody
shares are done.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.functions.evaluation import once
from castgraph.llm.rows import POSITION, positioned, stored
from castgraph.llm.words import map_texts

LEAST_WORDS = 5
GROUP_VARIANTS = 1_000_000
FACTOR = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(FACTOR, -1, 1 << 64))
WHOLE, PAIRED = 0, -1
LAST = np.iinfo(np.int64).max

_LINES = "lines array<struct<line_no: int, line: bigint, halves: array<bigint>>>"


def _hash(text: bytes) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def half_keys(words: list[bytes]) -> list[int]:
    """Hashes of the line's first and last words that a near line agrees in.

    With at most one word different, a line and one of m words or more share
    (m - 1) // 2 words at the beginning or at the end.
    """
    if len(words) < LEAST_WORDS - 1:
        return []
    sizes = {(len(words) - 1) // 2, (len(words) - 2) // 2}
    return [_hash(b"%d " % side + b" ".join(words[:k] if side else words[-k:])) for k in sizes for side in (0, 1)]


def line_keys(text: bytes) -> list[dict]:
    """Number, hash and half keys of each line that has words."""
    out = []
    for number, line in enumerate(text.split(b"\n")):
        if words := line.split():
            out.append({"line_no": number, "line": _hash(b" ".join(words)), "halves": half_keys(words)})
    return out


def variants(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the line and of the line without each word, and the place of that word; WHOLE for the line."""
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64)
    ahead = np.append(np.uint64(0), np.cumsum(codes * np.cumprod(np.full(len(codes), FACTOR, np.uint64))))
    shorter = ahead[:-1] + (ahead[-1] - ahead[1:]) * INVERSE
    return np.append(ahead[-1], shorter).view(np.int64), np.arange(len(codes) + 1)


def is_near(one: str, other: str) -> bool:
    """Whether one changed, added or missing word turns one line into the other."""
    a, b = sorted((one.split(" "), other.split(" ")), key=len)
    if len(b) - len(a) > 1 or len(b) < LEAST_WORDS:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)):] == b[same + 1:]


def _ages(doc: np.ndarray, line_no: np.ndarray, line: np.ndarray) -> np.ndarray:
    """The place of each line in the order of all, the earliest first."""
    age = np.zeros(len(line), np.int64)
    age[np.lexsort([line, line_no, doc])] = np.arange(len(line))
    return age


def _spread(n_groups: int):
    """The variants of lines, by group.

    A line that shares a variant and place with an earlier one of its batch is
    PAIRED with that: the row has the earlier line as variant, and any group will do.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column(0).fill_null(LAST).to_numpy()
            line_no, line = (batch.column(i).to_numpy() for i in (1, 2))
            made = [variants(t.encode().split()) for t in batch.column(3).to_pylist()]
            if not made:
                continue
            owner = np.repeat(np.arange(len(made)), [len(v) for v, _ in made])
            variant, place = (np.concatenate(x) for x in zip(*made))
            order = np.lexsort([_ages(doc, line_no, line)[owner], place, variant])
            begin = np.nonzero(np.append(True, (np.diff(variant[order]) != 0) | (np.diff(place[order]) != 0)))[0]
            first = np.zeros(len(order), np.int64)
            first[order] = np.repeat(order[begin], np.diff(np.append(begin, len(order))))
            paired = first != np.arange(len(order))
            columns = {"group": np.where(paired, line[owner], variant) % n_groups,
                       "variant": np.where(paired, line[owner[first]], variant),
                       "place": np.where(paired, PAIRED, place).astype(np.int32),
                       "doc_id": doc[owner], "line_no": line_no[owner].astype(np.int32), "line": line[owner]}
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))
    return run


def _earliest(group: pa.Table) -> pa.Table:
    """For each line the earliest lines that share a variant with it in the right way."""
    variant, place, line, doc, line_no = (
        group[c].to_numpy() for c in ("variant", "place", "line", "doc_id", "line_no"))
    paired = place == PAIRED
    pairs = line[paired], variant[paired]
    variant, place, line, doc, line_no = (c[~paired] for c in (variant, place, line, doc, line_no))
    age = _ages(doc, line_no, line)
    found = [pairs]
    # Lines with the same word left out, and the shortened lines with those that are whole.
    for keys in ([variant, place], [variant]):
        order = np.lexsort([age, *keys])
        begin = np.nonzero(np.append(True, np.any([np.diff(k[order]) != 0 for k in keys], axis=0)))[0][:len(order)]
        size = np.diff(np.append(begin, len(order)))
        first = np.repeat(order[begin], size)
        if len(keys) == 1:
            # Of the lines that are whole here there is one; it is compared with the earliest, all others with it.
            whole = np.full(len(begin), -1)
            group_of = np.repeat(np.arange(len(begin)), size)
            is_whole = place[order] == WHOLE
            whole[group_of[is_whole]] = order[is_whole]
            first = np.where(is_whole, first, whole[group_of])
        use = (first >= 0) & (age[first] < age[order])
        found.append((line[order[use]], line[first[use]]))
    return pa.table({"line": np.concatenate([f[0] for f in found]), "earlier": np.concatenate([f[1] for f in found])})


def repeated_lines(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """carry..., n_lines, removed: the numbers of each document's lines that repeat an earlier one.

    docs has doc_id (bigint) and text.  Lines end at a line feed and count from
    0; runs of white space inside a line count as one space.  A line repeats an
    earlier one that equals it or is near it; earlier is a smaller doc_id (null
    last), then a smaller line number.  Every line is judged on the input, so the
    earlier line may itself be one that is removed.  Lines without words stay.
    """
    def read(texts: list[bytes]) -> dict[str, pa.Array]:
        return {"n_lines": pa.array([t.count(b"\n") + 1 if t else 0 for t in texts], pa.int64()),
                "lines": pa.array([line_keys(t) for t in texts], pa.list_(pa.struct(
                    [("line_no", pa.int32()), ("line", pa.int64()), ("halves", pa.list_(pa.int64()))])))}

    placed = positioned(docs)
    keep = list(dict.fromkeys(["doc_id", *carry, *POSITION]))
    read_docs = stored(map_texts(placed, keep, f"n_lines bigint, {_LINES}", read), "lines")
    spot = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "line_no", *POSITION)
    every = read_docs.select("doc_id", *POSITION, F.inline("lines")).withColumn("spot", spot)
    firsts = stored(every.groupBy("line").agg(F.min("spot").alias("spot"), F.count("*").alias("n"),
                                              F.first("halves").alias("halves")), "first_lines")

    halves = firsts.select("line", F.explode("halves").alias("half"))
    shared = (halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b"))
              .where("a < b").select("half"))
    open_lines = halves.join(shared, "half", "left_semi").select("line").distinct()
    wanted = (firsts.join(open_lines, "line", "left_semi").select("line", "spot.*")
              .groupBy(*POSITION).agg(F.collect_list(F.struct("line_no", "line")).alias("wanted")))
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)
    picked = F.transform("wanted", lambda w: F.struct(
        w["line_no"].alias("line_no"), w["line"].alias("line"), F.get(F.col("all_lines"), w["line_no"]).alias("text")))
    texts = stored(placed.select("doc_id", *POSITION, "text").join(wanted, list(POSITION))
                   .select("doc_id", "wanted", once(lines).alias("all_lines")).select("doc_id", F.inline(picked))
                   .withColumn("text", F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))), "open_lines")

    n_groups = 8 + (texts.agg(F.sum(F.char_length("text"))).first()[0] or 0) // (6 * GROUP_VARIANTS)
    spread = "group bigint, variant bigint, place int, doc_id bigint, line_no int, line bigint"
    met = (texts.select("doc_id", "line_no", "line", "text").mapInArrow(_spread(n_groups), spread)
           .groupBy("group").applyInArrow(_earliest, "line bigint, earlier bigint").distinct())
    pairs = (met.join(texts.select("line", F.col("text").alias("one")), "line")
             .join(texts.select(F.col("line").alias("earlier"), F.col("text").alias("other")), "earlier"))
    near = pairs.select("line", F.struct("one", "other").alias("texts")).mapInArrow(_checked, "line bigint").distinct()

    # Only lines that are repeated, written first: adaptive execution can then split one that a third of the texts have.
    first = stored(firsts.join(near.withColumn("near", F.lit(True)), "line", "left").where("n > 1 or near")
                   .select("line", F.col("spot").alias("first"), "near"), "repeated_lines")
    removed = (every.join(first, "line").where((F.col("spot") != F.col("first")) | F.col("near"))
               .groupBy(*POSITION).agg(F.array_sort(F.collect_list("line_no")).alias("removed")))
    none = F.array().cast("array<int>")
    return (read_docs.select(*carry, *POSITION, "n_lines").join(removed, list(POSITION), "left")
            .select(*carry, "n_lines", F.coalesce("removed", none).alias("removed")))


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines that really are near their earlier one."""
    for batch in batches:
        good = [is_near(t["one"], t["other"]) for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(pa.array(good, pa.bool_()))], names=["line"])


def without_lines(text: Column, removed: Column) -> Column:
    """text without the lines of these numbers."""
    return F.array_join(F.filter(F.split(text, "\n", -1), lambda _, i: ~F.array_contains(removed, i)), "\n")
