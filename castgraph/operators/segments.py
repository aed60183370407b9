"""Names among the terms of a word segmenter, and how they compare with the dictionary scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.functions.joins import bounded_broadcast
from castgraph.functions.text import doc_key
from castgraph.operators import extract


def term_mentions(segmented: DataFrame, dictionary: DataFrame) -> DataFrame:
    """line_id, pos, name: terms that equal a dictionary name by code point."""
    terms = segmented.select("line_id", F.posexplode("terms.term").alias("pos", "name"))
    return terms.join(bounded_broadcast(dictionary.select("name"), dictionary.count()), "name", "left_semi")


def term_name_lists(segmented: DataFrame, novel: DataFrame, dictionary: DataFrame) -> DataFrame:
    """line_id, doc, line_no, names: per line with a name among its terms, the names in text order.

    Only lines that the novels hold count; copies of a line count once.
    """
    found = term_mentions(segmented, dictionary).groupBy("line_id").agg(
        F.array_sort(F.collect_list(F.struct("pos", "name"))).alias("found"))
    lines = novel.select("line_id", doc_key(F.col("file_name")).alias("doc"), "line_no").distinct()
    return found.join(lines, "line_id").select("line_id", "doc", "line_no", F.col("found.name").alias("names"))


def compare_with_scan(segmented: DataFrame, novel: DataFrame, dictionary: DataFrame, names: list[str]) -> DataFrame:
    """name, by_terms, by_scan, lines_both, lines_terms_only, lines_scan_only per name either way finds.

    Compared are the lines that have both a text and a list of terms.
    """
    listed = segmented.where(F.col("terms").isNotNull())
    texts = novel.where(F.col("line").isNotNull())
    terms = term_mentions(listed.join(texts.select("line_id"), "line_id", "left_semi"), dictionary)
    scanned = extract.line_name_sets(texts.join(listed.select("line_id"), "line_id", "left_semi"), names)
    both = terms.select("line_id", "name", F.lit(1).alias("t"), F.lit(0).alias("s")).unionByName(
        scanned.select("line_id", F.explode("names").alias("name"), F.lit(0).alias("t"), F.lit(1).alias("s")))
    per_line = both.groupBy("name", "line_id").agg(F.sum("t").alias("t"), F.sum("s").alias("s"))
    return per_line.groupBy("name").agg(
        F.sum("t").alias("by_terms"), F.sum("s").alias("by_scan"),
        F.count_if((F.col("t") > 0) & (F.col("s") > 0)).alias("lines_both"),
        F.count_if(F.col("s") == 0).alias("lines_terms_only"), F.count_if(F.col("t") == 0).alias("lines_scan_only"))
