"""The corpus jobs over the shared tables: functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm import (bpe, centroids, exact_dedup, knn, language_id, licenses, line_dedup, mixing, passages, phrases,
                           pii, simhash, toxicity)
from castgraph.sources.tables import read_table

SHINGLE_WORDS = 3
TOXIC_FROM = 0.7
NEIGHBOURS = 20


def held_out() -> Column:
    """A third of the documents, by their id, from which no model learns."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    model = language_id.train(docs.where(~held_out()))
    return language_id.predict(docs, model, ["doc_id"]).select("doc_id", held_out().alias("held_out"),
                                                               "lang_pred", "score", "accepted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes whose sources weigh 1, 2, 3 in turn."""
    return mixing.mix(read_table(spark, data_dir, "documents", "doc_id", "source", "text"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it is in."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return simhash.near_groups(docs, SHINGLE_WORDS).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "kept")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of texts equal but for white space, and the one that stays."""
    return exact_dedup.exact_groups(read_table(spark, data_dir, "documents", "doc_id", "text"))


def toxicity_weights(docs: DataFrame, data_dir: str) -> DataFrame:
    labels = read_table(docs.sparkSession, data_dir, "labels", "doc_id", "toxic")
    return toxicity.train(docs, labels.where(~held_out()))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents not held out."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    scored = toxicity.score(docs, toxicity_weights(docs, data_dir), ["doc_id"])
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    definition = bpe.tokenizer_definition(spark, tokenizer_path())
    encoded = bpe.encode(read_table(spark, data_dir, "documents", "doc_id", "text"), definition, decoded=True)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind and the places of all spans."""
    found = pii.find_spans(read_table(spark, data_dir, "documents", "doc_id", "text"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("spans", lambda s: s["number"] < len(pii.BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(k.name) for k in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"),
                        F.transform("spans", lambda s: s["score"]).alias("scores"))


def _whole_vectors(spark: SparkSession, data_dir: str, steps: int) -> DataFrame:
    """vec_id and v, the finite vectors with their components in steps of 1/steps, rounded down."""
    rows = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return rows.where(F.col("embedding").isNotNull() & finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * steps)).alias("v"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector, in steps of 1/64."""
    points = _whole_vectors(spark, data_dir, 64).select(
        F.col("vec_id").alias("id"), "v", (F.col("vec_id") % 20 == 0).alias("is_query"))
    return knn.nearest(points, NEIGHBOURS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier documents."""
    left = passages.remove_repeats(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of every document repeat an earlier line, but for one word at most."""
    found = line_dedup.repeated_lines(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_lines", F.size("removed").cast("long").alias("n_removed"), "removed")


def collocated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, data_dir, "documents", "text", "lang"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector after ten rounds with eight centroids, in steps of 1/1024."""
    return centroids.cluster(_whole_vectors(spark, data_dir, 1024), k=8, rounds=10, seed=3)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or holds."""
    found = licenses.license_spans(read_table(spark, data_dir, "documents", "doc_id", "text"))

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    starts = F.col("names.start")
    shares = F.concat(F.col("names.share"), F.col("wordings.share"), F.array(F.lit(0.0)))
    return found.select(
        "doc_id", "n_words", F.size("names").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), listed(F.col("names.label")).alias("base_labels"),
        listed(F.concat("names.label", "wordings.label")).alias("labels"), F.array_max(shares).alias("score"), "wordings")
