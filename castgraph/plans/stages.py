"""Stages run alone on the text files an earlier stage wrote.

Each job reads the line-text table of a stage's output (name lists, pair
counts, adjacency rows, saved round states), parses it with the
quarantining readers of ``sources.text_files`` and continues the chain from
there.  The restart jobs find the last complete saved round of a stopped
rank or label job and finish it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.operators import clustering, components, cooc, labels as lp, pagerank as pr, settling, weights
from castgraph.session import new_run_dir
from castgraph.sources import tables, text_files as tf
from castgraph.sources.rounds import RoundStore, materialize


def _vertex_count(edges: DataFrame) -> int:
    """Measured number of vertices of a written edge table."""
    return pr.vertices_of(edges).count()


def _one_way(edges: DataFrame) -> DataFrame:
    """Keep u -> v only when u < v by UTF-8 bytes."""
    return edges.where(F.col("src") < F.col("dst"))


# ------------------------------------------------------------ pair counts

def pairs_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pair-count lines as typed rows, repeats kept."""
    return tf.parse_pairs(tables.pair_count_lines(spark, data_dir))


def pair_count_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair-count lines that do not parse, with the first reason."""
    return tf.pair_rejects(tables.pair_count_lines(spark, data_dir))


def pair_count_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts re-summed per pair with the rows and files behind them."""
    parsed = tf.parse_pairs(tables.pair_count_lines(spark, data_dir))
    return parsed.groupBy("src", "dst").agg(
        F.sum("cnt").cast("bigint").alias("cnt"), F.count("*").alias("rows"),
        F.countDistinct("source_file").alias("files"))


def pair_symmetry_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs whose two directions disagree after re-summing."""
    return cooc.asymmetric_pairs(tf.parse_pairs(tables.pair_count_lines(spark, data_dir)))


def _normalized_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = tf.parse_pairs(tables.pair_count_lines(spark, data_dir))
    return weights.edge_weights(weights.resum(parsed.select("src", "dst", "cnt")))


def normalization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage three alone: pair files to weighted edges, with quarantine and adjacency text."""
    work = new_run_dir(spark, "normalization")
    lines = tables.pair_count_lines(spark, data_dir)
    tf.pair_rejects(lines).write.parquet(posixpath.join(work, "rejects"))
    edges = materialize(_normalized_edges(spark, data_dir), "edges")
    tf.write_text(tf.adjacency_text(edges), posixpath.join(work, "adjacency"))
    return edges


def pagerank_from_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages three and four chained from pair files."""
    edges = materialize(_normalized_edges(spark, data_dir), "edges")
    return pr.pagerank(edges, vertex_bound=_vertex_count(edges))


def communities_from_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages three and five chained from pair files."""
    edges = materialize(_normalized_edges(spark, data_dir), "edges")
    return lp.communities(lp.label_propagation(edges, vertex_bound=_vertex_count(edges)))


# ------------------------------------------------------------- name lists

def name_lists_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name-list lines parsed back into arrays of names."""
    return tf.parse_name_lists(tables.name_list_lines(spark, data_dir))


def cooccurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage two alone: name-list files to pair counts, written as text."""
    lists = tf.parse_name_lists(tables.name_list_lines(spark, data_dir))
    pairs = cooc.pair_counts(lists, "names")
    tf.write_text(tf.pairs_text(pairs), new_run_dir(spark, "pairs"))
    return pairs


# -------------------------------------------------------------- adjacency

def adjacency_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency lines parsed into weighted edges; rejected lines quarantined."""
    lines = tables.adjacency_lines(spark, data_dir)
    tf.adjacency_rejects(lines).write.parquet(new_run_dir(spark, "adjacency-rejects"))
    return tf.parse_adjacency(lines)


def connected_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The separate parts of the graph in the adjacency files: each name with its part's smallest name and size."""
    return components.connected_names(_adjacency_edges(spark, data_dir))


def name_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each name's neighbours in the adjacency files know each other."""
    return clustering.name_clustering(_adjacency_edges(spark, data_dir))


def settled_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every label change on the way to settled communities, which are written as text."""
    turns = settling.settled_labels(_adjacency_edges(spark, data_dir))
    found = lp.communities(settling.last_labels(turns))
    tf.write_text(tf.communities_text(found), new_run_dir(spark, "communities"), order=["label"])
    return turns


def adjacency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency lines whose form breaks what the rank and label jobs assume."""
    rows = tf.adjacency_rows(tables.adjacency_lines(spark, data_dir))
    name = F.when(F.col("reason").isNull(), F.col("name")).otherwise(
        F.split(F.col("value"), "\t", 2).getItem(0))
    rows = rows.withColumn("key", name)
    repeats = rows.groupBy("key").agg(F.count("*").alias("copies"))
    rows = rows.join(repeats, "key", "left")
    sorted_ok = F.forall(
        F.sequence(F.lit(1), F.greatest(F.size("dsts") - 1, F.lit(1))),
        lambda i: (F.size("dsts") < 2) | (F.element_at("dsts", i) < F.element_at("dsts", i + 1)))
    self_link = F.array_contains("dsts", F.col("name"))
    problem = (F.when(F.col("reason").isNotNull(), F.lit("unparsed"))
               .when(F.col("copies") > 1, F.lit("repeated_source"))
               .when(~sorted_ok, F.lit("unsorted"))
               .when(self_link, F.lit("self_link"))
               .when(F.abs(F.col("w5_sum") - 100000) > F.col("degree") / F.lit(2.0),
                     F.lit("weight_sum")))
    return (rows.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("source_file", F.col("key").alias("name"), "problem"))


def _adjacency_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every link of every valid adjacency line.

    A line that is repeated sends its rank or its votes once per copy, as
    the line-by-line jobs did; adjacency_checks reports such lines.
    """
    return tf.parse_adjacency(tables.adjacency_lines(spark, data_dir))


def rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage four alone: 20 rank rounds over adjacency files, then the ranking as text."""
    edges = materialize(_adjacency_edges(spark, data_dir), "edges")
    store = RoundStore(spark, job="rank")
    ranks = pr.pagerank(edges, store=store, vertex_bound=_vertex_count(edges))
    ranked = pr.ranking(ranks, decimals=None)
    tf.write_text(tf.ranking_text(ranked), new_run_dir(spark, "ranking"), order=["pos"])
    return ranked


def label_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage five alone: 10 label rounds over adjacency files, then communities as text."""
    edges = materialize(_adjacency_edges(spark, data_dir), "edges")
    store = RoundStore(spark, job="label")
    comms = lp.communities(lp.label_propagation(edges, store=store,
                                                vertex_bound=_vertex_count(edges)))
    tf.write_text(tf.communities_text(comms), new_run_dir(spark, "communities"), order=["label"])
    return comms


def pagerank_one_way_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rounds 0, 1, 2 and 20 when edges have no reverse."""
    edges = materialize(_one_way(_adjacency_edges(spark, data_dir)), "edges")
    store = RoundStore(spark, job="rank")
    pr.pagerank(edges, store=store, vertex_bound=_vertex_count(edges))
    return store.history().where(F.col("iteration").isin(0, 1, 2, 20))


def label_one_way_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels after 10 rounds when edges have no reverse."""
    edges = materialize(_one_way(_adjacency_edges(spark, data_dir)), "edges")
    return lp.label_propagation(edges, vertex_bound=_vertex_count(edges))


# ------------------------------------------------------------ round state

def round_states_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved rank and label states as typed rows."""
    parsed = tf.parse_round_states(tables.round_states(spark, data_dir))
    return parsed.drop("links")


def round_state_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which saved rounds of each job are complete, and where to resume."""
    parsed = tf.parse_round_states(tables.round_states(spark, data_dir))
    names = parsed.select("job", "round", "name").distinct()
    first = names.where(F.col("round") == 0).select("job", "name", F.lit(1).alias("in0"))
    n0 = first.groupBy("job").agg(F.count("*").alias("n0"))
    per_round = (names.join(first, ["job", "name"], "left").groupBy("job", "round")
                 .agg(F.count("*").alias("names"), F.count("in0").alias("matched")))
    totals = parsed.groupBy("job", "round").agg(F.sum("rank").alias("rank_total"))
    s = (per_round.join(n0, "job", "left").join(totals, ["job", "round"])
         .withColumn("complete", F.coalesce((F.col("names") == F.col("n0"))
                                            & (F.col("matched") == F.col("n0")), F.lit(False))))
    last = (s.where("complete").groupBy("job").agg(F.max("round").alias("last")))
    return (s.join(last, "job", "left")
            .select("job", "round", "names", "complete",
                    F.when(F.col("job") == "rank", F.col("rank_total")).alias("rank_total"),
                    F.coalesce(F.col("round") == F.col("last"), F.lit(False)).alias("resume")))


def _resume_point(spark: SparkSession, data_dir: str, job: str):
    """(round, parsed rows of that round) of the highest complete saved round."""
    summary = round_state_summary(spark, data_dir).where((F.col("job") == job) & F.col("resume"))
    row = summary.select("round").first()
    if row is None:
        raise ValueError(f"no complete saved round of the {job} job")
    r = int(row["round"])
    parsed = tf.parse_round_states(tables.round_states(spark, data_dir))
    state = parsed.where((F.col("job") == job) & (F.col("round") == r))
    return r, state


def _state_edges(state: DataFrame) -> DataFrame:
    links = state.select(F.col("name").alias("src"), F.explode("links").alias("l"))
    return links.select("src", F.col("l.dst").alias("dst"), F.col("l.weight").alias("weight"),
                        F.col("l.w5").alias("w5"))


def rank_job_restart(spark: SparkSession, data_dir: str, rounds: int = pr.ROUNDS) -> DataFrame:
    """Resume a stopped rank job from its last complete round and finish it."""
    r, state = _resume_point(spark, data_dir, "rank")
    start = state.select("name", "rank").dropDuplicates(["name"])
    if r >= rounds:
        return start
    edges = materialize(_state_edges(state), "edges")
    return pr.pagerank(edges, rounds=rounds, start=start, start_round=r,
                       vertex_bound=_vertex_count(edges))


def label_job_restart(spark: SparkSession, data_dir: str, rounds: int = lp.ROUNDS) -> DataFrame:
    """Resume a stopped label job from its last complete round and finish it."""
    r, state = _resume_point(spark, data_dir, "label")
    start = state.select("name", F.col("state").alias("label")).dropDuplicates(["name"])
    if r >= rounds:
        return start
    edges = materialize(_state_edges(state), "edges")
    return lp.label_propagation(edges, rounds=rounds, start=start, start_round=r,
                                vertex_bound=_vertex_count(edges))
