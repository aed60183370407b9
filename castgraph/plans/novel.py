"""The character graph of the novels: every stage wired from the two input tables.

``NovelGraph`` builds each intermediate result once per object, lazily:
the cleaned dictionary, the name list of every line, the pair counts and
the weighted edges (written once as a table, since the iterative stages
scan them every round), then the rank and label rounds.  The functions at
the bottom are the named jobs; each takes a session and the folder that
holds the tables.
"""

from __future__ import annotations

import posixpath
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.functions.joins import BROADCAST_MAX_ROWS, bounded_broadcast
from castgraph.functions.text import LINE_DELIMITERS, NAME_LIST_DELIMITERS
from castgraph.operators import cooc, dictionary as dic, extract, labels as lp, pagerank as pr
from castgraph.operators import lookup, segmenter, segments, spellings, weights
from castgraph.session import new_run_dir
from castgraph.sources import tables, text_files as tf
from castgraph.sources.rounds import RoundStore, materialize
from castgraph.streaming import incremental


class NovelGraph:
    """Lazy stages of the novel job family over one folder of tables.

    With reused=True the names of each line and the pair counts are written
    once, for jobs that need them more than once.
    """

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None, reused: bool = False):
        self.reused = reused
        self.spark = spark
        self.data_dir = data_dir
        self.work_dir = work_dir or new_run_dir(spark, "novel")

    def out(self, name: str) -> str:
        return posixpath.join(self.work_dir, name)

    # ---------------------------------------------------------- inputs
    @cached_property
    def novel(self) -> DataFrame:
        return tables.novel_lines(self.spark, self.data_dir)

    @cached_property
    def raw_dictionary(self) -> DataFrame:
        return tables.name_dictionary(self.spark, self.data_dir)

    @cached_property
    def dictionary(self) -> DataFrame:
        return dic.clean_dictionary(self.raw_dictionary)

    @cached_property
    def names(self) -> list[str]:
        return extract.dictionary_names(self.dictionary)

    # ---------------------------------------------------------- stage one
    @cached_property
    def line_names(self) -> DataFrame:
        found = extract.line_names(self.novel, self.names)
        return materialize(found, "line_names") if self.reused else found

    @cached_property
    def line_sets(self) -> DataFrame:
        """line_id, names: what the graph needs of stage one, read from two columns."""
        if self.reused:
            return self.line_names.select("line_id", "names")
        return extract.line_name_sets(self.novel, self.names)

    @cached_property
    def mentions(self) -> DataFrame:
        return extract.mentions(self.line_names)

    # ---------------------------------------------------------- stage two
    @cached_property
    def pairs(self) -> DataFrame:
        """src, dst, cnt: lines (distinct line_id) holding both names."""
        counted = cooc.pair_counts(self.line_sets, "names")
        return materialize(counted, "pairs") if self.reused else counted

    # ---------------------------------------------------------- stage three
    @cached_property
    def edges(self) -> DataFrame:
        """src, dst, cnt, w5, weight, written once below the work folder."""
        lazy = weights.edge_weights(self.pairs, vertex_bound=len(self.names))
        return materialize(lazy, "edges")

    @property
    def vertex_bound(self) -> int:
        # Every vertex is a dictionary name.
        return len(self.names)

    # ---------------------------------------------------------- stage four
    @cached_property
    def rank_store(self) -> RoundStore:
        return RoundStore(self.spark, self.out("rank"))

    @cached_property
    def ranks(self) -> DataFrame:
        return pr.pagerank(self.edges, store=self.rank_store, vertex_bound=self.vertex_bound)

    @cached_property
    def ranking(self) -> DataFrame:
        return pr.ranking(self.ranks)

    # ---------------------------------------------------------- stage five
    @cached_property
    def label_store(self) -> RoundStore:
        return RoundStore(self.spark, self.out("label"))

    @cached_property
    def labels(self) -> DataFrame:
        return lp.label_propagation(self.edges, store=self.label_store,
                                    vertex_bound=self.vertex_bound)

    @cached_property
    def communities(self) -> DataFrame:
        return lp.communities(self.labels)

    # ---------------------------------------------------------- whole chain
    def profile(self) -> DataFrame:
        """name, rank, label: one row per vertex."""
        return vertex_profile(self.edges, self.ranks, self.labels)

    def run_all(self) -> DataFrame:
        """Every stage with its text outputs, then the profile of the vertices."""
        tf.write_text(tf.name_lists_text(extract.name_lists(self.line_names)),
                      self.out("name_lists"), partition_by="doc")
        tf.write_text(tf.pairs_text(self.pairs), self.out("pairs"))
        tf.write_text(tf.adjacency_text(self.edges), self.out("adjacency"))
        tf.write_text(tf.ranking_text(self.ranking), self.out("ranking"), order=["pos"])
        tf.write_text(tf.communities_text(self.communities), self.out("communities"),
                      order=["label"])
        return self.profile()


def vertex_profile(edges: DataFrame, ranks: DataFrame, labels: DataFrame) -> DataFrame:
    """name, rank, label: one row per vertex of the edges."""
    return (pr.vertices_of(edges).join(ranks, "name", "left").join(labels, "name", "left")
            .select("name", F.coalesce(F.col("rank"), F.lit(0.0)).alias("rank"), "label"))


# ====================================================================== jobs
# Loading and the dictionary

def doc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed novel lines, one per line id; repeated deliveries are merged and listed in a written report."""
    repeats = materialize(extract.repeated_deliveries(tables.read_table(spark, data_dir, "novel_lines", "line_id")),
                          "repeated_deliveries")
    return extract.doc_lines(tables.read_table(spark, data_dir, "novel_lines"), repeats)


def doc_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document key of each novel file name."""
    return extract.doc_names(tables.novel_lines(spark, data_dir))


def dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned dictionary: name, first_entry, entries."""
    return dic.clean_dictionary(tables.name_dictionary(spark, data_dir))


def dictionary_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank, repeated, padded or delimiter-holding dictionary entries."""
    return dic.dictionary_issues(tables.name_dictionary(spark, data_dir))


def nested_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of names where one lies inside the other."""
    return dic.nested_names(dictionary(spark, data_dir))


def derived_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent long words of the novels, a name list without a hand-made one."""
    lines = extract.typed_lines(tables.novel_lines(spark, data_dir)).where(F.col("line").isNotNull())
    return dic.derived_dictionary(lines, "doc", "line")


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line ids delivered more than once and whether the copies are equal."""
    novel = tables.read_table(spark, data_dir, "novel_lines")
    repeated = novel.join(extract.repeated_deliveries(novel), "line_id", "left_semi")
    per_row = repeated.groupBy(*novel.columns).agg(F.count("*").alias("n"))
    per_id = per_row.groupBy("line_id").agg(F.sum("n").alias("copies"), F.count("*").alias("variants"))
    return per_id.where(F.col("copies") > 1).select(
        "line_id", F.col("copies").cast("bigint"), (F.col("variants") == 1).alias("same"))


def late_loaded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines loaded more than a day after the first line of their file."""
    novel = tables.novel_lines(spark, data_dir)
    first = novel.groupBy("line_id").agg(F.min("loaded_at").alias("loaded_at"),
                                         F.first("file_name").alias("file_name"),
                                         F.first("line_no").alias("line_no"))
    starts = novel.groupBy("file_name").agg(F.min("loaded_at").alias("file_start"))
    delay = (F.unix_micros("loaded_at") - F.unix_micros("file_start")) / F.lit(3_600_000_000.0)
    return (first.join(starts, "file_name")
            .withColumn("delay_hours", delay)
            .where(F.col("delay_hours") > 24.0)
            .select("line_id", "file_name", "line_no", "loaded_at", "delay_hours"))


# Stage one

def name_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dictionary name found in the novels, with its place in the line."""
    g = NovelGraph(spark, data_dir)
    return g.mentions.select("doc", "line_no", "pos", "name")


def name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of each line with a mention, in text order."""
    return extract.name_lists(NovelGraph(spark, data_dir).line_names)


def mention_extraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one alone: name lists per line, written as one folder per document."""
    g = NovelGraph(spark, data_dir, reused=True)
    lists = extract.name_lists(g.line_names)
    _write_name_lists(lists, g.out, LINE_DELIMITERS)
    return lists


def _write_name_lists(lists: DataFrame, out, refused: tuple[str, ...]) -> None:
    """The lists as one text folder per document, and beside them the names that could not be written."""
    tf.write_text(tf.name_lists_text(lists, refused), out("name_lists"), partition_by="doc")
    tf.refused_names(lists, refused).write.parquet(out("refused_names"))


def segmented_extraction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one from a segmenter's terms: per line the terms that are names, written as name lists."""
    g = NovelGraph(spark, data_dir)
    lists = materialize(segments.term_name_lists(
        tables.segmented_lines(spark, data_dir), g.novel, g.dictionary), "term_names")
    _write_name_lists(lists, g.out, NAME_LIST_DELIMITERS)
    return lists


def statistical_segmentation_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one with our own word segmenter: the terms and names of every line.

    It learns from four fifths of the segmented lines; how its names agree with the
    other lines is written as a report, beside the name lists of each document.
    """
    g = NovelGraph(spark, data_dir)
    segmented = tables.segmented_lines(spark, data_dir)
    held_out = F.col("line_id") % 5 == 0
    words = segmenter.word_counts(segmented.where(~held_out), g.dictionary)
    cut = segmenter.segment(tables.spread(doc_lines(spark, data_dir)), words, ["line_id", "doc", "line_no"])
    lists = materialize(segmenter.names_in_terms(materialize(cut, "terms"), g.dictionary), "term_names")
    segmenter.agreement(lists, segmented.where(held_out), g.dictionary).write.parquet(g.out("agreement"))
    _write_name_lists(lists.where(F.size("names") > 0), g.out, NAME_LIST_DELIMITERS)
    return lists


def names_outside_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that the segmenter saw and the dictionary lacks, with their mentions in all novels."""
    g = NovelGraph(spark, data_dir)
    new = materialize(lookup.new_names(tables.segmented_lines(spark, data_dir), g.dictionary), "new_names")
    return lookup.outside_mentions(extract.typed_lines(g.novel), g.dictionary, new)


def segmentation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per name, what the dictionary scan and the word segmenter each find and miss."""
    g = NovelGraph(spark, data_dir)
    return segments.compare_with_scan(tables.segmented_lines(spark, data_dir), g.novel, g.dictionary, g.names)


def name_lists_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The name lists as text lines, one folder per document."""
    g = NovelGraph(spark, data_dir, reused=True)
    text = tf.name_lists_text(extract.name_lists(g.line_names))
    tf.write_text(text, g.out("name_lists"), partition_by="doc")
    return text


def token_mode_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-word matches of dictionary names in spaced text."""
    g = NovelGraph(spark, data_dir)
    return extract.token_mentions(g.novel, g.dictionary, g.dictionary.count())


def doc_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines with names, mentions and distinct names."""
    return extract.doc_name_counts(NovelGraph(spark, data_dir).line_names)


def name_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions, lines and documents of every dictionary name."""
    g = NovelGraph(spark, data_dir)
    return extract.name_frequency(g.line_names, g.dictionary)


def unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary names never mentioned, and whether they are shadowed."""
    g = NovelGraph(spark, data_dir)
    return extract.unmatched_names(g.novel, g.dictionary, g.names)


def missed_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that differ from a dictionary name only in case or Unicode form, with their uses."""
    g = NovelGraph(spark, data_dir)
    return spellings.missed_spellings(g.novel, g.dictionary)


def crowded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines naming more than 50 different names."""
    return extract.crowded_lines(NovelGraph(spark, data_dir).line_names, max_names=50).drop("line_id")


def lines_with_many_names(spark: SparkSession, data_dir: str, max_names: int = 10) -> DataFrame:
    """Lines naming more than max_names different names, and what each adds to the pair counts."""
    return extract.crowded_lines(NovelGraph(spark, data_dir).line_names, max_names)


# Stage two

def cooc_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines shared by every ordered pair of different names."""
    return NovelGraph(spark, data_dir).pairs


def cooc_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents shared by every ordered pair of different names."""
    g = NovelGraph(spark, data_dir)
    found = extract.line_matches(g.novel, g.names).select("doc", F.explode(F.array_distinct("names")).alias("name"))
    return cooc.group_pair_counts(found, "doc", "name")


def similar_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document the five others whose names are most like its own."""
    g = NovelGraph(spark, data_dir)
    found = extract.line_matches(g.novel, g.names).select("doc", F.explode(F.array_distinct("names")).alias("name"))
    return cooc.similar_groups(found, "doc", "name")


def strongest_partner(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each name, the name it shares the most lines with."""
    return cooc.strongest_partner(NovelGraph(spark, data_dir).pairs)


def pairs_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts as text lines 'src,dst<TAB>cnt'."""
    g = NovelGraph(spark, data_dir, reused=True)
    text = tf.pairs_text(g.pairs)
    tf.write_text(text, g.out("pairs"))
    return text


def pairs_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts written as text and parsed back; pairs that cannot be written go to a report."""
    g = NovelGraph(spark, data_dir, reused=True)
    tf.refused_pairs(g.pairs).write.parquet(g.out("refused_pairs"))
    tf.write_text(tf.pairs_text(g.pairs), g.out("pairs"))
    back = spark.read.text(g.out("pairs")).withColumn("source_file", F.input_file_name())
    return tf.parse_pairs(back).select("src", "dst", "cnt")


# Stage three

def edge_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted directed edges of the novel graph."""
    return NovelGraph(spark, data_dir).edges


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per source with its neighbours in byte order."""
    return weights.adjacency(NovelGraph(spark, data_dir).edges)


def adjacency_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency rows as text lines."""
    g = NovelGraph(spark, data_dir)
    text = tf.adjacency_text(g.edges)
    tf.write_text(text, g.out("adjacency"))
    return text


def adjacency_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjacency written as text and parsed back: every edge keeps its w5."""
    g = NovelGraph(spark, data_dir)
    tf.write_text(tf.adjacency_text(g.edges), g.out("adjacency"))
    back = spark.read.text(g.out("adjacency")).withColumn("source_file", F.input_file_name())
    return tf.parse_adjacency(back).select("src", "dst", "w5")


def weight_sum_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, how far its rounded weights sum from one."""
    return weights.weight_sums(NovelGraph(spark, data_dir).edges)


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbourhood size, total and largest count of every vertex."""
    return weights.vertex_degrees(NovelGraph(spark, data_dir).edges)


# Stage four

def pagerank_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round 0 of the rank job."""
    g = NovelGraph(spark, data_dir)
    return pr.initial_ranks(g.edges).select(F.lit(0).alias("iteration"), "name", "rank")


def pagerank_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round 1 of the rank job."""
    g = NovelGraph(spark, data_dir)
    return pr.pagerank(g.edges, rounds=1, store=g.rank_store, vertex_bound=g.vertex_bound)


def pagerank_novel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every name after 20 rounds."""
    return NovelGraph(spark, data_dir).ranks


def pagerank_damped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank after 20 rounds with damping 0.85."""
    g = NovelGraph(spark, data_dir)
    return pr.pagerank(g.edges, damping=pr.DAMPING, store=RoundStore(spark, g.out("damped")),
                       vertex_bound=g.vertex_bound)


def ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All names by descending rank, written as 'rank<TAB>name' text."""
    g = NovelGraph(spark, data_dir)
    tf.write_text(tf.ranking_text(g.ranking), g.out("ranking"), order=["pos"])
    return g.ranking


def ranking_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking as text lines in rank order."""
    g = NovelGraph(spark, data_dir)
    text = tf.ranking_text(g.ranking)
    tf.write_text(text, g.out("ranking"), order=["pos"])
    return text


def pagerank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank state of rounds 0 to 20, kept partitioned by iteration."""
    g = NovelGraph(spark, data_dir)
    g.ranks
    return g.rank_store.history()


def pagerank_mass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total rank of every round."""
    g = NovelGraph(spark, data_dir)
    g.ranks
    return pr.rank_mass(g.rank_store.history())


# Stage five

def label_init(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round 0 of the label job."""
    g = NovelGraph(spark, data_dir)
    return lp.initial_labels(g.edges).select(F.lit(0).alias("iteration"), "name", "label")


def label_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The votes of the first label round."""
    g = NovelGraph(spark, data_dir)
    return lp.label_votes(g.edges, lp.initial_labels(g.edges), small=g.vertex_bound <= BROADCAST_MAX_ROWS)


def label_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """One synchronous label round from the initial labels."""
    g = NovelGraph(spark, data_dir)
    return lp.label_propagation(g.edges, rounds=1, store=g.label_store,
                                vertex_bound=g.vertex_bound)


def label_propagation_novel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of every name after 10 rounds."""
    return NovelGraph(spark, data_dir).labels


def communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names grouped by final label, written as 'label<TAB>members' text."""
    g = NovelGraph(spark, data_dir)
    tf.write_text(tf.communities_text(g.communities), g.out("communities"), order=["label"])
    return g.communities


def communities_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The communities as text lines in label order."""
    from castgraph.functions.ordering import with_positions
    g = NovelGraph(spark, data_dir)
    text = tf.communities_text(g.communities)
    tf.write_text(text, g.out("communities"), order=["label"])
    return with_positions(text, [F.col("label").asc()]).select("pos", "value")


def community_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The communities in rows of at most 10,000 names, for graphs of any size."""
    return lp.community_segments(NovelGraph(spark, data_dir).labels)


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label state of rounds 0 to 10, kept partitioned by iteration."""
    g = NovelGraph(spark, data_dir)
    g.labels
    return g.label_store.history()


def label_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names whose label changes between rounds 9 and 10."""
    g = NovelGraph(spark, data_dir)
    g.labels
    return lp.label_flips(g.label_store.history(), last=lp.ROUNDS)


def label_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label round, how many names changed their label and how many of them swapped back."""
    g = NovelGraph(spark, data_dir)
    g.labels
    return lp.label_changes(g.label_store.history())


def rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rank round, the summed and the largest change of any name's rank."""
    g = NovelGraph(spark, data_dir)
    g.ranks
    return pr.rank_changes(g.rank_store.history())


def community_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared-line counts between the final communities, and inside each."""
    g = NovelGraph(spark, data_dir)
    small = g.vertex_bound <= BROADCAST_MAX_ROWS
    return lp.community_graph(g.edges, g.labels, small)


def community_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many communities have each size."""
    return lp.community_sizes(NovelGraph(spark, data_dir).communities)


def community_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest-ranked member of every community."""
    g = NovelGraph(spark, data_dir)
    joined = (g.labels.join(g.ranks, "name", "left")
              .withColumn("rank", F.coalesce(F.col("rank"), F.lit(0.0))))
    best = joined.groupBy("label").agg(
        F.count("*").alias("size"),
        F.min(F.struct((-F.round("rank", 6)).alias("neg"), F.col("name"), F.col("rank"))).alias("b"),
        F.sum("rank").alias("rank_sum"))
    return best.select("label", "size", F.col("b.name").alias("leader"),
                       F.col("b.rank").alias("leader_rank"), "rank_sum")


def document_graph_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how its mentioned names spread over the communities."""
    g = NovelGraph(spark, data_dir, reused=True)
    per_name = g.mentions.groupBy("doc", "name").agg(F.count("*").alias("n"))
    labelled = per_name.join(bounded_broadcast(g.labels, g.vertex_bound), "name")
    return labelled.groupBy("doc", "label").agg(
        F.count("*").alias("names"), F.sum("n").cast("bigint").alias("mentions"))


def character_graph_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole chain with every text output; one profile row per vertex."""
    return NovelGraph(spark, data_dir, reused=True).run_all()


def novel_graphs_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A graph, ranks and communities for every document on its own: doc, name, rank, label.

    Names carry their document in front, so the graphs of all documents are
    separate parts of one graph and go through the rounds together.
    """
    g = NovelGraph(spark, data_dir)
    keyed = g.line_names.select(
        "line_id", F.transform("names", lambda n: F.concat(F.col("doc"), F.lit("\0"), n)).alias("names"))
    edges = materialize(weights.edge_weights(cooc.pair_counts(keyed, "names")), "edges")
    bound = pr.vertices_of(edges).count()
    whole = vertex_profile(edges, pr.pagerank(edges, vertex_bound=bound), lp.label_propagation(edges, vertex_bound=bound))
    doc = F.substring_index("name", "\0", 1)
    return whole.select(doc.alias("doc"), *[
        F.substr(F.col(c), F.length(doc) + 2).alias(c) if c != "rank" else F.col(c) for c in ("name", "rank", "label")])


# Approximate reports

def approx_name_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of documents mentioning each name."""
    from castgraph.operators import approx
    return approx.name_reach(NovelGraph(spark, data_dir).mentions)


def approx_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct name pairs and of graph vertices."""
    from castgraph.operators import approx
    return approx.distinct_pairs(NovelGraph(spark, data_dir, reused=True).line_sets, "names")


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name pairs sharing at least a thousandth of all pair counts."""
    from castgraph.operators import approx
    return approx.heavy_pairs(NovelGraph(spark, data_dir, reused=True).line_sets, "names")


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the final ranks."""
    from castgraph.operators import approx
    return approx.rank_quantiles(NovelGraph(spark, data_dir).ranks)


# Incremental loads

def pair_counts_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts kept current by merging daily load batches into a stored table."""
    return _daily_table(NovelGraph(spark, data_dir)).pairs()


def _daily_table(g: NovelGraph) -> incremental.PairTable:
    table = incremental.PairTable(g.spark, g.out("pair_table"))
    incremental.merge_daily(tables.read_table(g.spark, g.data_dir, "novel_lines"), g.names, table)
    return table


def pair_counts_withdraw_novel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored pair counts after the largest document has been withdrawn from them."""
    g = NovelGraph(spark, data_dir)
    table = _daily_table(g)
    table.withdraw(incremental.largest_document(g.novel))
    return table.pairs()
