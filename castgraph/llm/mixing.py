"""Mixing sources to target weights by balanced sampling (the cube method).

Every source gets a target number of words.  A document's expected number of
copies is its source's target divided by the source's size: a whole part that
every document gets, and a fraction that becomes one more copy or none.  The
fractions are decided by moving them along directions that change neither the
expected number of documents nor of words, until they reach 0 or 1.

With two totals to keep, any three open documents have such a direction, so a
block of documents ends with at most two open ones.  Blocks of one source run
in parallel; what they leave open meets in new blocks until one block is left,
where the last documents are decided with the word total kept as long as
possible.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castgraph.llm.rows import stored
from castgraph.llm.words import map_texts

BLOCK_ROWS = 4096
OPEN = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[int], most_repeats: int) -> DataFrame:
    """source_no, source, n_docs, source_size, target: one row per source.

    Sources in code point order, null last, take the weights in turn.  A target
    is level * weight, or most_repeats times the source's size where that is
    less; the level is such that the targets add up to all words.  Filling the
    sources that reach their limit first, the level left for the others rises
    up to the right one and falls after it, so it is the largest seen.
    """
    by_source = sizes.groupBy("source").agg(F.count("*").alias("n_docs"), F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    turn = F.element_at(F.array(*map(F.lit, weights)), ((F.col("source_no") - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * most_repeats
    filled = Window.orderBy(F.col("limit") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(filled), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0))
    return (by_source.withColumn("source_no", number).withColumn("weight", turn).withColumn("limit", limit)
            .withColumn("level", left / weight_left)
            .withColumn("level", F.max("level").over(everything))
            .select("source_no", "source", "n_docs", "source_size",
                    F.least(F.col("limit").cast("double"), F.col("level") * F.col("weight")).alias("target")))


def settle(chance: np.ndarray, size: np.ndarray, rng: np.random.Generator, last: bool) -> np.ndarray:
    """Move chances to 0 or 1, keeping their sum and their sum weighted by size.

    At most two stay open; when last is set these are decided too, first along
    the direction that keeps the words, then by lot.
    """
    chance, size, draws = chance.tolist(), size.tolist(), rng.random(2 * len(chance) + 4).tolist()
    waiting = [i for i, p in enumerate(chance) if OPEN < p < 1 - OPEN][::-1]
    moving: list[int] = []
    while waiting or (last and moving):
        while waiting and len(moving) < 3:
            moving.append(waiting.pop())
        if len(moving) == 3:
            a, b, c = (size[i] for i in moving)
            step = [c - b, a - c, b - a] if not a == b == c else [1, -1, 0]
        elif not last:
            break
        elif len(moving) == 2:
            a, b = (size[i] for i in moving)
            step = [b, -a] if a and b else [1, -1]
        else:
            step = [1]
        ahead = min(((1 - chance[i]) / s if s > 0 else chance[i] / -s) for i, s in zip(moving, step) if s)
        back = min((chance[i] / s if s > 0 else (1 - chance[i]) / -s) for i, s in zip(moving, step) if s)
        go = ahead if draws.pop() * (ahead + back) < back else -back
        for i, s in zip(moving, step):
            chance[i] += go * s
        moving = [i for i in moving if OPEN < chance[i] < 1 - OPEN]
    return np.array([round(p) if not OPEN < p < 1 - OPEN else p for p in chance], float)


def exchange(chosen: np.ndarray, size: np.ndarray, words: float) -> np.ndarray:
    """Bring the words of the chosen documents (1, others 0) nearer to a number of words.

    Each step gives up one document for another, or changes only one, whichever comes
    nearest, until no such step helps.
    """
    chosen = chosen.copy()
    order = np.argsort(size, kind="stable")
    while True:
        over = chosen @ size - words
        inside, outside = order[chosen[order] == 1], order[chosen[order] == 0]
        # Nothing is a document of size 0, so a step can also only give up or only take one.
        gives, takes = np.append(0, size[inside]), np.append(0, size[outside])
        place = np.searchsorted(takes, gives - over)
        left = np.stack([np.maximum(place - 1, 0), np.minimum(place, len(takes) - 1)])
        miss = np.abs(over - gives + takes[left])
        side, give = np.unravel_index(miss.argmin(), miss.shape)
        if miss[side, give] >= abs(over) - OPEN:
            return chosen
        take = left[side, give]
        chosen[inside[give - 1:give]] = 0
        chosen[outside[take - 1:take]] = 1


def _settled(rows: DataFrame, last: bool, turn: int, seed: int) -> DataFrame:
    """rows with their chances settled inside each block of a source."""
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by([("size", "descending"), ("doc_id", "ascending"), ("row", "ascending")])
        rng = np.random.default_rng([seed, turn, block["source_no"][0].as_py(), block["block"][0].as_py()])
        before, size = block["chance"].to_numpy(), block["size"].to_numpy()
        chance = settle(before, size, rng, last)
        if last:  # what the last open documents miss is made up for by an exchange
            free = (before > OPEN) & (before < 1 - OPEN)
            chance[free] = exchange(chance[free], size[free], before[free] @ size[free])
        return block.set_column(block.column_names.index("chance"), "chance", pa.array(chance))

    spot = F.xxhash64(F.coalesce("doc_id", "row"), F.lit(turn))
    dealt = rows.withColumn("block", F.pmod(spot, F.ceil(F.col("open") / BLOCK_ROWS)))
    return dealt.groupBy("source_no", "block").applyInArrow(run, dealt.schema)


def mix(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most_repeats: int = 3,
        carry: Sequence[str] = (), seed: int = 20) -> DataFrame:
    """How often the mix takes every document.

    docs has doc_id (bigint), source (string) and text.  Returns doc_id,
    carry..., size (words of the text), source_size, target, copies (0 to
    most_repeats) and taken = size * copies.  The taken words of a source miss
    its target by less than one document.  Null texts are empty, null sources
    are one source.  A corpus without words has targets of 0 and no copies.
    Equal seeds give equal mixes.
    """
    def count(texts: list[bytes]) -> dict[str, pa.Array]:
        return {"size": pa.array([len(t.split()) for t in texts], pa.int64())}

    sizes = stored(map_texts(docs, list(dict.fromkeys(["doc_id", "source", *carry])), "size bigint", count)
                   .withColumn("row", F.monotonically_increasing_id()), "sizes")
    sources = stored(source_targets(sizes, weights, most_repeats), "sources")
    largest = sources.agg(F.max("n_docs")).first()[0] or 0
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (sizes.join(sources.withColumnRenamed("source", "__source"),
                       F.col("__source").eqNullSafe(F.col("source"))).drop("__source")
            .withColumn("whole", F.floor(rate)).withColumn("chance", rate - F.col("whole"))
            .withColumn("open", F.col("n_docs")))
    decided, turn = [], 0
    while True:
        last = largest <= BLOCK_ROWS
        now = stored(_settled(rows, last, turn, seed), "mix")
        is_open = (F.col("chance") > OPEN) & (F.col("chance") < 1 - OPEN)
        decided.append(now.where(~is_open))
        if last:
            break
        rows = now.where(is_open).drop("block").withColumn("open", 2 * F.ceil(F.col("open") / BLOCK_ROWS))
        largest, turn = 2 * -(-largest // BLOCK_ROWS), turn + 1
    out = decided[0]
    for part in decided[1:]:
        out = out.union(part.select(out.columns))
    copies = (F.col("whole") + F.round("chance")).cast("int")
    return out.select("doc_id", *carry, "size", "source_size", "target", copies.alias("copies"),
                      (F.col("size") * copies).alias("taken"))
