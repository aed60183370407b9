"""Communities that settle: linked names never change their labels in the same turn.

When all names vote at once, two names that are linked mostly to each other take each
other's label in every round.  Here a name that wants to change waits while a linked name
with a smaller lot wants to change too, so of two linked names at most one moves.  Lots are
drawn anew in every turn, from the name and the turn, so reruns agree and nobody waits
for ever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.functions.joins import sent_each_round
from castgraph.operators.pagerank import vertices_of
from castgraph.sources.rounds import materialize

MOST_CHANGES = 50


def _wishes(edges: DataFrame, state: DataFrame, size: int, most_changes: int) -> DataFrame:
    """name, wish: names that support another label more than their own, and the one they support most."""
    theirs = sent_each_round(state.select(F.col("name").alias("dst"), "label"), size)
    votes = edges.join(theirs, "dst").groupBy(F.col("src").alias("name"), "label").agg(F.sum("w5").alias("support"))
    own = sent_each_round(state.select("name", F.col("label").alias("own"), "changes"), size)
    best = votes.join(own, "name").where(F.col("changes") < most_changes).groupBy("name").agg(
        F.min(F.struct((-F.col("support")).alias("less"), "label")).alias("best"),
        F.sum(F.when(F.col("label") == F.col("own"), F.col("support")).otherwise(0)).alias("present"))
    return best.where(-F.col("best.less") > F.col("present")).select("name", F.col("best.label").alias("wish"))


def settled_labels(edges: DataFrame, most_changes: int = MOST_CHANGES) -> DataFrame:
    """turn, name, label: the label of every name at turn 0 and after each change.

    edges has src, dst and w5; a name's support for a label is the sum of its own w5 to
    neighbours that hold it.  Links from a name to itself count for nothing.  A name
    changes to the label it supports most, the smallest of equals, if it supports its
    present one less, and at most most_changes times.  The turns end when no name may change.
    """
    names = vertices_of(edges)
    edges = materialize(edges.where("src <> dst").groupBy("src", "dst").agg(F.sum("w5").alias("w5")), "edges")
    links = materialize(edges.select("src", "dst").union(edges.select("dst", "src")).distinct(), "links")
    state = materialize(names.select("name", F.col("name").alias("label"), F.lit(0).alias("changes")), "labels")
    size = state.count()
    rows, turn = [state.select(F.lit(0).alias("turn"), "name", "label")], 0
    while True:
        turn += 1
        wishes = materialize(_wishes(edges, state, size, most_changes).withColumn("lot", F.struct(F.xxhash64("name", F.lit(turn)), "name")), "wishes")
        waiting = wishes.count()
        if not waiting:
            break
        rival = sent_each_round(wishes.select(F.col("name").alias("dst"), F.col("lot").alias("other")), waiting)
        mine = sent_each_round(wishes.select(F.col("name").alias("src"), "lot"), waiting)
        blocked = links.join(mine, "src").join(rival, "dst").where("other < lot").select(F.col("src").alias("name")).distinct()
        moves = materialize(wishes.join(blocked, "name", "left_anti").select("name", "wish"), "moves")
        rows.append(moves.select(F.lit(turn).alias("turn"), "name", F.col("wish").alias("label")))
        state = materialize(state.join(moves, "name", "left").select(
            "name", F.coalesce("wish", "label").alias("label"), (F.col("changes") + F.col("wish").isNotNull().cast("int")).alias("changes")), "labels")
    out = rows[0]
    for part in rows[1:]:
        out = out.union(part)
    return out


def last_labels(turns: DataFrame) -> DataFrame:
    """name, label after the last change of each name."""
    return turns.groupBy("name").agg(F.max_by("label", "turn").alias("label"))
