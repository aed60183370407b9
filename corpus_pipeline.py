"""The corpus pipeline: from raw documents to the token ids of a training mix.

Each stage takes the documents that the one before it kept and returns documents
of the same columns; the last returns their tokens.  Stages are written and read
again in between, so a lost executor repeats at most one of them.

Every stage takes null texts as empty ones, keeps columns it does not know, and
gives an empty table for an empty one.  Rows are told apart by their place in the
files, so rows with the same or no doc_id are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm import bpe, exact_dedup, mixing, queries, rows, simhash, toxicity
from castgraph.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject.

    The model learns from the labelled documents among docs.  Repeated rows get the same
    score, so all or none of them stay; without labels every document stays.
    """
    weights = queries.toxicity_weights(docs, sf_dir)
    whole = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("doc"), "text")
    scored = toxicity.score(whole, weights, ["doc"])
    return scored.where(F.col("score") < queries.TOXIC_FROM).select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of texts that are equal but for white space.

    The one with the longest text stays, then the one with the smallest doc_id (null last);
    of repeated rows any one.  All texts without words are one group.
    """
    placed = rows.positioned(docs)
    return rows.only(placed, exact_dedup.exact_groups(placed, rows.POSITION).where("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.

    The one with the smallest doc_id stays (null last); of repeated rows any one.  Texts
    without words have a fingerprint of their own and are one group.
    """
    placed = rows.positioned(docs)
    return rows.only(placed, simhash.near_groups(placed, queries.SHINGLE_WORDS, rows.POSITION).where("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them.

    A document may come up to three times, as equal rows, or not at all.  Rows without a
    source are one source; texts without words add nothing to a mix.
    """
    placed = rows.positioned(docs)
    taken = mixing.mix(placed, carry=rows.POSITION).where("copies > 0").select(*rows.POSITION, "copies")
    whole = placed.select(F.struct(*(placed[c] for c in docs.columns)).alias("doc"), *rows.POSITION)
    return (whole.join(taken, list(rows.POSITION))
            .select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*"))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, source, ids and n_tokens of every document, checked by decoding them again.

    An empty text has no ids.  restored tells whether the ids decode to the text.
    """
    definition = bpe.tokenizer_definition(spark, queries.tokenizer_path())
    encoded = bpe.encode(docs, definition, ["doc_id", "source", "text"], decoded=True)
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select(
        "doc_id", "source", "ids", F.size("ids").cast("long").alias("n_tokens"), same.alias("restored"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix_sources),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = rows.stored(stage(spark, docs, sf_dir), name)
    return docs
