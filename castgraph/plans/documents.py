"""The word graph of the shared prose documents.

A line is a piece of a document's text between line breaks.  The name list
is derived from the corpus itself: long words found in several documents,
the most widespread first, a fixed number of them.  Each line's distinct
list words are intersected inside the scan's task, so only the (small)
per-line word sets reach the co-occurrence shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.functions.evaluation import once
from castgraph.operators import cooc, dictionary as dic, labels as lp, pagerank as pr, weights
from castgraph.sources import tables
from castgraph.sources.rounds import materialize

DICTIONARY_SIZE = 500


def document_lines(docs: DataFrame) -> DataFrame:
    """doc_id, line_no, line: non-empty pieces of each text between line breaks.

    A carriage return right before a line break is dropped; line_no counts
    all pieces, empty ones included.
    """
    pieces = docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.posexplode(F.split(F.col("text"), "\r?\n", -1)).alias("p", "line"))
    return pieces.where(F.length("line") > 0).select(
        "doc_id", (F.col("p") + 1).cast("bigint").alias("line_no"), "line")


class DocumentGraph:
    """Co-occurrence graph of the derived word list in the documents."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.docs = tables.documents(spark, data_dir)
        self._edges = None
        self._words = None

    def dictionary(self) -> DataFrame:
        return dic.derived_dictionary(self.docs, "doc_id", "text", size=DICTIONARY_SIZE)

    @property
    def words(self) -> list[str]:
        """The derived list, at most DICTIONARY_SIZE words by construction."""
        if self._words is None:
            self._words = [r["name"] for r in self.dictionary().select("name").collect()]
        return self._words

    def line_sets(self) -> DataFrame:
        """doc_id, line_no, names: the distinct list words of each line."""
        found = F.array_distinct(F.filter(dic.letter_words(F.col("line")), lambda w: w.isin(self.words)))
        return (document_lines(self.docs)
                .select("doc_id", "line_no", once(found).alias("names"))
                .where(F.size("names") > 0))

    def pairs(self) -> DataFrame:
        return cooc.pair_counts(self.line_sets(), "names")

    def edges(self) -> DataFrame:
        if self._edges is None:
            lazy = weights.edge_weights(self.pairs(), vertex_bound=len(self.words))
            self._edges = materialize(lazy, "document-edges")
        return self._edges

    def ranks(self) -> DataFrame:
        return pr.pagerank(self.edges(), vertex_bound=len(self.words))

    def labels(self) -> DataFrame:
        return lp.label_propagation(self.edges(), vertex_bound=len(self.words))


def documents_cooc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines shared by every ordered pair of derived list words."""
    return DocumentGraph(spark, data_dir).pairs()


def documents_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every word after 20 rounds."""
    return DocumentGraph(spark, data_dir).ranks()


def documents_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word communities after 10 label rounds."""
    return lp.communities(DocumentGraph(spark, data_dir).labels())


def documents_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole chain: one row per word vertex with rank and label."""
    g = DocumentGraph(spark, data_dir)
    vertices = pr.vertices_of(g.edges())
    return (vertices.join(g.ranks(), "name", "left").join(g.labels(), "name", "left")
            .select("name", F.coalesce(F.col("rank"), F.lit(0.0)).alias("rank"), "label"))
