"""Jobs that correct stored results after the novels or the dictionary have changed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.functions.timeparts import utc_day
from castgraph.operators import extract, labels as lp, line_index, lookup, pagerank as pr, updates, weights
from castgraph.plans.novel import NovelGraph
from castgraph.sources.rounds import RoundStore, materialize
from castgraph.streaming.incremental import PairTable

BATCH_DAYS = 7


def graph_after_new_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranks and communities before and after the last week's lines, updated from the saved rounds.

    name, old_rank, rank, old_label, label per name with an edge afterwards.  How many names
    each round computed again is written as a report.
    """
    g = NovelGraph(spark, data_dir)
    day = utc_day(F.col("loaded_at"))
    first, last = g.novel.agg(F.min(day), F.max(day)).first()
    if last is None:
        return spark.createDataFrame([], "name string, old_rank double, rank double, old_label string, label string")
    begin = last - timedelta(days=BATCH_DAYS - 1)
    table = PairTable(spark, g.out("pair_table"))
    bound = len(g.names)

    def edges_now(name: str) -> DataFrame:
        return materialize(weights.edge_weights(table.pairs(), vertex_bound=bound), name)

    table.apply(g.novel.where(day < begin), g.names, first, begin - timedelta(days=1))
    old_edges = edges_now("old_edges")
    stores = {name: RoundStore(spark, g.out(name)) for name in ("old_rank", "rank", "old_label", "label")}
    old_ranks = pr.pagerank(old_edges, store=stores["old_rank"], vertex_bound=bound)
    old_labels = lp.label_propagation(old_edges, store=stores["old_label"], vertex_bound=bound)

    table.apply(g.novel.where(day >= begin), g.names, begin, last)
    edges = edges_now("edges")
    updates.update_ranks(old_edges, edges, stores["old_rank"], stores["rank"]).write.parquet(g.out("rank_report"))
    updates.update_labels(old_edges, edges, stores["old_label"], stores["label"]).write.parquet(g.out("label_report"))
    return (stores["label"].load(lp.ROUNDS).join(stores["rank"].load(pr.ROUNDS), "name", "left")
            .join(old_ranks.withColumnRenamed("rank", "old_rank"), "name", "left")
            .join(old_labels.withColumnRenamed("label", "old_label"), "name", "left")
            .select("name", "old_rank", "rank", "old_label", "label"))


def correct_mentions(spark: SparkSession, lines: DataFrame, old: DataFrame, new: DataFrame, out) -> DataFrame:
    """line_id, start, name, change: what another dictionary changes in the stored mentions.

    lines has line_id and line; old and new have the names before and after.  The mentions and
    pair counts under the old dictionary, both corrected, and the number of lines that were
    searched again are written to the folders that out gives.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(out(name))
        return spark.read.schema(df.schema).parquet(out(name))

    mentions = stored(lookup.line_mentions(lines, old), "old_mentions")
    pairs = stored(line_index.mention_pairs(mentions), "old_pairs")
    index = line_index.index_lines(lines)

    searched = line_index.lines_to_search(index, mentions, old, new)
    changes = stored(line_index.mention_changes(lines, searched, mentions, new), "changes")
    line_index.corrected_mentions(mentions, changes).write.parquet(out("mentions"))
    line_index.corrected_pairs(pairs, mentions, changes).write.parquet(out("pairs"))
    searched.agg(F.count("*").alias("searched_again")).write.parquet(out("report"))
    return changes


def dictionary_change_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changes when every 20th entry comes into the dictionary and every 21st leaves it."""
    g = NovelGraph(spark, data_dir)
    lines = extract.typed_lines(g.novel).select("line_id", "line")
    return correct_mentions(spark, lines, g.dictionary.where("first_entry % 20 <> 0"),
                            g.dictionary.where("first_entry % 21 <> 0"), g.out)
