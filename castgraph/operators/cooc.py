"""Stage two: co-occurrence counts of items that share a group.

A group is a line (names of a line), a document, or an order (its suppliers
or parts).  Each group becomes the sorted set of its distinct items; equal
sets are merged first and carry how many groups they stand for, so a set
repeated in a large share of the groups is expanded into pairs only once.
Pairs are generated with a < b straight from the sorted array (no self-join,
no filtering of the mirrored half), counted with map-side partial
aggregation, and mirrored after the count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castgraph.functions.joins import bounded_broadcast
from castgraph.session import ship_package
from castgraph.sources.rounds import materialize


def item_sets(df: DataFrame, items: str | Column) -> DataFrame:
    """items (sorted distinct array), groups (how many groups hold exactly this set)."""
    col = F.col(items) if isinstance(items, str) else items
    sets = df.select(F.array_sort(F.array_distinct(col)).alias("items")).where(F.size("items") >= 2)
    return sets.groupBy("items").agg(F.count("*").alias("groups"))


def unordered_pairs(sets: DataFrame) -> DataFrame:
    """a, b, cnt with a < b: groups whose item set holds both."""
    firsts = sets.select("items", "groups", F.posexplode("items").alias("i", "a"))
    later = F.slice("items", F.col("i") + 2, F.size("items") - F.col("i") - 1)
    pairs = firsts.select("a", F.explode(later).alias("b"), "groups")
    return pairs.groupBy("a", "b").agg(F.sum("groups").alias("cnt"))


def mirror(unordered: DataFrame) -> DataFrame:
    """src, dst, cnt in both directions from rows with a < b (one pass, no union)."""
    both = F.explode(F.array(F.struct(F.col("a").alias("src"), F.col("b").alias("dst")),
                             F.struct(F.col("b").alias("src"), F.col("a").alias("dst"))))
    return unordered.select(both.alias("e"), "cnt").select("e.src", "e.dst", "cnt")


def pair_counts(df: DataFrame, items: str | Column) -> DataFrame:
    """src, dst, cnt: ordered pairs of different items and the groups holding both."""
    return mirror(unordered_pairs(item_sets(df, items))).select(
        "src", "dst", F.col("cnt").cast("bigint").alias("cnt"))


# Largest group whose items are gathered into one array; larger groups are
# counted block by block.
BLOCK_ITEMS = 2048


def _block_pairs(rows: DataFrame, group_col: str, item_col: str, block: int) -> DataFrame:
    """a, b, cnt (a < b) from the distinct rows of groups of more than block rows.

    A group of k items is cut into C = ceil(k / block) chunks by a hash of
    the item.  Every item is sent to the C blocks (chunk pair i <= j) it is
    part of; each block is gathered in one task and yields the pairs inside
    its chunk (i = j) or between its two chunks (i < j).  So each pair of the
    group is made in exactly one block, and no task holds more than two
    chunks, however large the group.
    """
    # k: the group's number of distinct items.
    chunks = F.ceil(F.col("k") / F.lit(block)).cast("int")
    keyed = rows.select(group_col, item_col,
                        F.pmod(F.xxhash64(item_col), chunks).cast("int").alias("c"),
                        chunks.alias("n"))
    spread = keyed.select(group_col, item_col, "c",
                          F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("x"))
    blocks = (spread.select(group_col, F.least("c", "x").alias("i"), F.greatest("c", "x").alias("j"),
                            F.struct(F.col("c"), F.col(item_col).alias("item")).alias("e"))
              .groupBy(group_col, "i", "j").agg(F.collect_list("e").alias("es")))
    left = F.array_sort(F.transform(F.filter("es", lambda e: e["c"] == F.col("i")), lambda e: e["item"]))
    right = F.transform(F.filter("es", lambda e: e["c"] == F.col("j")), lambda e: e["item"])
    sides = blocks.select("i", "j", left.alias("l"), right.alias("r"))
    inside = (sides.where(F.col("i") == F.col("j"))
              .select(F.col("l").alias("items"), F.lit(1).cast("bigint").alias("groups")))
    across = (sides.where(F.col("i") < F.col("j"))
              .select(F.explode("l").alias("u"), "r")
              .select("u", F.explode("r").alias("v"))
              .select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b")))
    within = unordered_pairs(inside)
    return within.unionByName(across.groupBy("a", "b").agg(F.count("*").alias("cnt")))


def group_pair_counts(df: DataFrame, group_col: str, item_col: str,
                      block: int = BLOCK_ITEMS) -> DataFrame:
    """src, dst, cnt: for (group, item) rows, the groups holding both items of each ordered pair.

    Distinct (group, item) rows are formed once, with partial aggregation.  Groups
    of at most block items are gathered into arrays and merged by equal item
    set; larger groups are counted block by block, so no group is ever
    gathered whole into one task.  The large groups are found first: there
    are at most rows / block of them, and their keys are broadcast when that
    measured count is within the broadcast bound, else joined with a shuffle.
    """
    given = df.select(group_col, item_col).where(
        F.col(group_col).isNotNull() & F.col(item_col).isNotNull())
    rows = materialize(given.distinct(), "group_items")
    large = rows.groupBy(group_col).agg(F.count("*").alias("k")).where(F.col("k") > block)
    n_large = large.count()
    if n_large == 0:
        small_rows, large_pairs = rows, None
    else:
        keys = bounded_broadcast(large, n_large)
        small_rows = rows.join(keys, group_col, "left_anti")
        large_pairs = _block_pairs(rows.join(keys, group_col), group_col, item_col, block)
    small = small_rows.groupBy(group_col).agg(F.collect_list(item_col).alias("items"))
    pairs = unordered_pairs(item_sets(small, "items"))
    if large_pairs is not None:
        pairs = pairs.unionByName(large_pairs).groupBy("a", "b").agg(F.sum("cnt").alias("cnt"))
    return mirror(pairs).select("src", "dst", F.col("cnt").cast("bigint").alias("cnt"))


def strongest_partner(pairs: DataFrame) -> DataFrame:
    """name, partner, cnt, share: the dst with the largest count per src."""
    best = pairs.groupBy("src").agg(
        F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("dst"))).alias("best"),
        F.sum("cnt").alias("total"))
    return best.select(F.col("src").alias("name"), F.col("best.dst").alias("partner"),
                       (-F.col("best.neg")).alias("cnt"),
                       ((-F.col("best.neg")).cast("double") / F.col("total").cast("double")).alias("share"))


# Groups, and items of them, that are compared with as many others at once.
CHUNK_GROUPS = 2048
CHUNK_ITEMS = 4_000_000
ITEMS_AT_ONCE = 2048


def _shared_items(left: pa.Table, right: pa.Table) -> np.ndarray:
    """How many items each group on the left shares with each on the right; both have items (numbers)."""
    sides = [(np.repeat(np.arange(len(t)), t["items"].combine_chunks().value_lengths().to_numpy()),
              t["items"].combine_chunks().flatten().to_numpy()) for t in (left, right)]
    both = np.intersect1d(sides[0][1], sides[1][1])
    owners, places = [], []
    for owner, items in sides:
        place = np.searchsorted(both, items)
        use = np.append(both, -1)[place] == items
        order = np.argsort(place[use], kind="stable")
        owners.append(owner[use][order])
        places.append(place[use][order])
    shared = np.zeros((len(left), len(right)), np.float32 if len(both) < 1 << 24 else np.float64)
    for begin in range(0, len(both), ITEMS_AT_ONCE):
        marks = []
        for table, owner, place in zip((left, right), owners, places):
            a, b = np.searchsorted(place, [begin, begin + ITEMS_AT_ONCE])
            marks.append(np.zeros((len(table), min(ITEMS_AT_ONCE, len(both) - begin)), np.float32))
            marks[-1][owner[a:b], place[a:b] - begin] = 1
        shared += marks[0] @ marks[1].T
    return shared


def _closest(table: pa.Table, others: pa.Table, shared: np.ndarray, places: int, names: list[str]) -> pa.Table:
    """The groups of others most like each group of table, at most places of them."""
    own, theirs = table["n"].to_numpy(), others["n"].to_numpy()
    alike = shared / (own[:, None] + theirs - shared.astype(np.float64))
    rows, found = np.arange(len(table)), []
    for _ in range(min(places, len(others))):
        best = alike.argmax(1)  # the first of equals: others are in order
        value = alike[rows, best]
        use = value > 0
        found.append((rows[use], best[use], value[use]))
        alike[rows, best] = 0
    at, best, value = (np.concatenate(x) for x in zip(*found))
    return pa.table([table["group"].take(pa.array(at)), others["group"].take(pa.array(best)),
                     pa.array(shared[at, best].astype(np.int64)), pa.array(value)], names=names)


def similar_groups(df: DataFrame, group_col: str, item_col: str, places: int = 5,
                   chunk: int = CHUNK_GROUPS) -> DataFrame:
    """group, place, other, shared, similarity: for each group the others whose items are most like its own.

    similarity is the number of shared items over that of the items of either group; ties go
    to the smaller group.  Groups without a shared item are no neighbours.

    The groups are cut into chunks by a hash, and each pair of chunks is compared in one task,
    which keeps only the best others of each group.  So what is shuffled is every group once
    for each chunk, and never a row for each two groups with a common item.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = materialize(df.select(F.col(group_col).alias("group"), F.col(item_col).alias("item"))
                       .where("group is not null").distinct(), "group_items")
    numbers = materialize(rows.where("item is not null").select("item").distinct()
                          .withColumn("number", F.monotonically_increasing_id()), "item_numbers")
    sets = materialize(rows.join(numbers, "item", "left").groupBy("group").agg(
        F.count("*").alias("n"), F.collect_list("number").alias("items")), "group_sets")
    size = sets.agg(F.count("*").alias("groups"), F.coalesce(F.sum("n"), F.lit(0)).alias("items")).first()
    chunks = max(-(-size["groups"] // chunk), -(-size["items"] // CHUNK_ITEMS), 1)
    part = F.pmod(F.xxhash64("group"), F.lit(chunks)).cast("int")
    blocks = (sets.withColumn("part", part).withColumn("x", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
              .select(F.least("part", "x").alias("i"), F.greatest("part", "x").alias("j"), "part", "group", "n", "items"))
    names = ["group", "other", "shared", "similarity"]
    kind = sets.schema["group"].dataType.simpleString()

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by("group")
        i, j = block["i"][0].as_py(), block["j"][0].as_py()
        left, right = (block.filter(pc.equal(block["part"], x)) for x in (i, j))
        shared = _shared_items(left, right)
        if not shared.size:
            return pa.table([block["group"][:0], block["group"][:0], pa.array([], pa.int64()), pa.array([], pa.float64())], names=names)
        if i == j:
            np.fill_diagonal(shared, 0)
            return _closest(left, right, shared, places, names)
        return pa.concat_tables([_closest(left, right, shared, places, names),
                                 _closest(right, left, shared.T, places, names)])

    near = blocks.groupBy("i", "j").applyInArrow(
        compare, f"group {kind}, other {kind}, shared bigint, similarity double")
    best = Window.partitionBy("group").orderBy(F.desc("similarity"), "other")
    return (near.withColumn("place", F.row_number().over(best)).where(F.col("place") <= places)
            .select(F.col("group").alias(group_col), "place", "other", "shared", "similarity"))


def asymmetric_pairs(pairs: DataFrame) -> DataFrame:
    """a, b, cnt_ab, cnt_ba for unordered pairs whose two directions differ."""
    summed = (pairs.where(F.col("src") != F.col("dst"))
              .groupBy("src", "dst").agg(F.sum("cnt").alias("cnt")))
    keyed = summed.select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"),
        F.when(F.col("src") < F.col("dst"), F.col("cnt")).otherwise(F.lit(0)).alias("ab"),
        F.when(F.col("src") > F.col("dst"), F.col("cnt")).otherwise(F.lit(0)).alias("ba"))
    both = keyed.groupBy("a", "b").agg(F.sum("ab").cast("bigint").alias("cnt_ab"),
                                       F.sum("ba").cast("bigint").alias("cnt_ba"))
    return both.where(F.col("cnt_ab") != F.col("cnt_ba"))
