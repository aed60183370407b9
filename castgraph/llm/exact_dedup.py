"""Exact duplicate removal by a tree merge of sorted digest runs.

Every partition of the corpus turns its texts into a run of digests: one entry
per distinct text with the best row and the number of copies seen so far.  Runs
then meet in rounds.  In each round FAN_IN neighbouring runs exchange their
entries by digest and are merged, so after log(partitions) rounds one entry per
text is left.  A text that fills a third of the corpus reaches any task as at
most FAN_IN entries, never as its copies.

Texts are equal when they agree after white space is deleted.  The entry's key
is the SHA-256 of that text together with its length, so a digest alone never
decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from castgraph.llm.rows import stored

FAN_IN = 16
KEY = ["digest", "n_normal"]


def without_space(text: Column) -> Column:
    """text without the ASCII white space characters; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "")


def digest_rows(docs: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """One narrow row per document: its digest and what decides who stays."""
    normal = without_space(F.col("text"))
    return stored(
        docs.select("doc_id", *carry,
                    F.monotonically_increasing_id().alias("row"),
                    F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"),
                    F.unhex(F.sha2(normal, 256)).alias("digest"),
                    F.char_length(normal).alias("n_normal")),
        "digests")


def merge_runs(digests: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """digest, n_normal, best, copies: one row per distinct text, merged in rounds.

    best orders rows by most characters, then smallest doc_id (a null doc_id
    last), then first row; ~x reverses the order of x without overflow.
    """
    runs = digests.rdd.getNumPartitions()
    merged = digests.select(
        *KEY, F.spark_partition_id().cast("long").alias("run"),
        F.struct("n_chars", F.bitwise_not("doc_id").alias("doc"), F.bitwise_not("row").alias("row")).alias("best"),
        F.lit(1).cast("long").alias("copies"))
    while True:
        runs = -(-runs // fan_in)
        merged = (merged.withColumn("run", F.floor(F.col("run") / fan_in))
                  .groupBy("run", *KEY)
                  .agg(F.max("best").alias("best"), F.sum("copies").alias("copies")))
        if runs <= 1:
            return merged.drop("run")


def exact_groups(docs: DataFrame, carry: Sequence[str] = (), fan_in: int = FAN_IN) -> DataFrame:
    """One row per document with the row of its group that stays.

    docs has doc_id (bigint) and text; other columns are ignored unless named
    in carry.  Returns doc_id, carry..., keep_id, group_size, kept, text_sha256.
    Null texts are empty texts, and all empty texts form one group.  Of rows
    equal in text, length and doc_id one row is kept.  An empty table gives an
    empty result.
    """
    digests = digest_rows(docs, carry)
    groups = merge_runs(digests, fan_in)
    return digests.join(groups, KEY).select(
        "doc_id", *carry,
        F.bitwise_not("best.doc").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.bitwise_not("best.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
