"""The chain over folders of text files: from plain novels to ranking and communities.

Each stage reads the folder that an earlier one wrote and writes its own, so any of
them can be run alone.  The inputs are a folder of novels, one text file each, and a
file with one name per line.  Output folders must not exist yet, except that the rank
and label stages take up the saved rounds of a run that was stopped.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.functions.text import FILE_DELIMITERS
from castgraph.operators import cooc, dictionary as dic, extract, labels as lp, pagerank as pr, weights
from castgraph.sources import tables, text_files as tf
from castgraph.sources.rounds import RoundStore, materialize


def write_name_lists(spark: SparkSession, novels: str, names_file: str, out: str) -> None:
    """Stage one: the names of each line, a folder per novel in out/name_lists.

    Names that the later files cannot hold are left out and counted in out/refused_names.
    """
    entries = spark.read.text(names_file).select(F.monotonically_increasing_id().alias("entry_no"),
                                                 F.col("value").alias("name"))
    names = extract.dictionary_names(dic.clean_dictionary(entries))
    lines = tables.spread(tf.novel_folder(spark, novels))
    lists = materialize(extract.name_lists(extract.line_matches(lines, names)), "name_lists")
    tf.write_text(tf.name_lists_text(lists, FILE_DELIMITERS), posixpath.join(out, "name_lists"), partition_by="doc")
    tf.refused_names(lists, FILE_DELIMITERS).write.parquet(posixpath.join(out, "refused_names"))


def write_pairs(spark: SparkSession, name_lists: str, out: str) -> None:
    """Stage two: how many lines of the name lists hold both names of each pair."""
    lists = tf.parse_name_lists(tf.lines_of(spark, name_lists))
    tf.write_text(tf.pairs_text(cooc.pair_counts(lists, "names")), out)


def write_adjacency(spark: SparkSession, pairs: str, out: str) -> None:
    """Stage three: the weighted links of each name from pair counts."""
    counts = weights.resum(tf.parse_pairs(tf.lines_of(spark, pairs)).select("src", "dst", "cnt"))
    tf.write_text(tf.adjacency_text(weights.edge_weights(counts)), out)


def _edges(spark: SparkSession, adjacency: str) -> tuple[DataFrame, int]:
    """The links of the adjacency rows, written once, and the number of names."""
    edges = materialize(tf.parse_adjacency(tf.lines_of(spark, adjacency)), "edges")
    return edges, pr.vertices_of(edges).count()


def write_ranking(spark: SparkSession, adjacency: str, out: str) -> DataFrame:
    """Stage four: ranks from adjacency rows, each round in out/rounds, the ranking in out/ranking."""
    edges, n_names = _edges(spark, adjacency)
    ranks = pr.pagerank(edges, store=RoundStore(spark, posixpath.join(out, "rounds")), vertex_bound=n_names)
    tf.write_text(tf.ranking_text(pr.ranking(ranks)), posixpath.join(out, "ranking"), order=["pos"])
    return ranks


def write_communities(spark: SparkSession, adjacency: str, out: str) -> DataFrame:
    """Stage five: labels from adjacency rows, each round in out/rounds, the communities in out/communities."""
    edges, n_names = _edges(spark, adjacency)
    labels = lp.label_propagation(edges, store=RoundStore(spark, posixpath.join(out, "rounds")), vertex_bound=n_names)
    tf.write_text(tf.communities_text(lp.communities(labels)), posixpath.join(out, "communities"), order=["label"])
    return labels


def run(spark: SparkSession, novels: str, names_file: str, out: str) -> DataFrame:
    """All stages, each in its own folder of out; returns name, rank, label."""
    def folder(name: str) -> str:
        return posixpath.join(out, name)

    write_name_lists(spark, novels, names_file, folder("names"))
    write_pairs(spark, folder("names/name_lists"), folder("pairs"))
    write_adjacency(spark, folder("pairs"), folder("adjacency"))
    return ranks_and_labels(write_ranking(spark, folder("adjacency"), folder("rank")),
                            write_communities(spark, folder("adjacency"), folder("label")))


def ranks_and_labels(ranks: DataFrame, labels: DataFrame) -> DataFrame:
    """name, rank, label of every name that has a label; rank 0 if none arrived."""
    return labels.join(ranks, "name", "left").select("name", F.coalesce("rank", F.lit(0.0)).alias("rank"), "label")


def resume(edges: DataFrame, rank_rounds: str, label_rounds: str) -> DataFrame:
    """name, rank, label: finish a rank run and a label run from the rounds they saved in these folders."""
    spark = edges.sparkSession
    edges = materialize(edges, "edges")
    n_names = pr.vertices_of(edges).count()
    return ranks_and_labels(pr.pagerank(edges, store=RoundStore(spark, rank_rounds), vertex_bound=n_names),
                            lp.label_propagation(edges, store=RoundStore(spark, label_rounds), vertex_bound=n_names))
