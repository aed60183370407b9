"""The name dictionary: cleaning, validation, nested names and a derived list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from castgraph.functions.text import clean_name, holds_any

# Characters that break the text formats when they sit inside a name:
# comma, pipe, tab, plain space and the ideographic space U+3000.
FORMAT_BREAKING = (",", "|", "\t", " ", "\u3000")


def clean_dictionary(raw: DataFrame) -> DataFrame:
    """name, first_entry, entries: one row per distinct cleaned name.

    Leading and trailing characters at or below U+0020 are cut and empty
    results dropped; case and Unicode form are kept as written.
    """
    cleaned = raw.select("entry_no", clean_name(F.col("name")).alias("name"))
    return (cleaned.where(F.length("name") > 0)
            .groupBy("name")
            .agg(F.min("entry_no").alias("first_entry"), F.count("*").alias("entries")))


def dictionary_issues(raw: DataFrame) -> DataFrame:
    """entry_no, name, issue for every entry with a problem, first issue only.

    Issues in order: blank, repeat (an earlier entry gives the same name),
    padded (cleaning changed it), delimiter (holds a format-breaking
    character or starts with '$' or '#').
    """
    cleaned = raw.select("entry_no", F.col("name").alias("raw"),
                         clean_name(F.col("name")).alias("clean"))
    first = (cleaned.where(F.length("clean") > 0).groupBy("clean")
             .agg(F.min("entry_no").alias("first_entry")))
    joined = cleaned.join(first, "clean", "left")
    issue = (F.when(F.length("clean") == 0, F.lit("blank"))
             .when(F.col("entry_no") > F.col("first_entry"), F.lit("repeat"))
             .when(F.col("clean") != F.col("raw"), F.lit("padded"))
             .when(holds_any(F.col("clean"), FORMAT_BREAKING)
                   | F.col("clean").startswith("$") | F.col("clean").startswith("#"),
                   F.lit("delimiter")))
    return (joined.select("entry_no", F.col("raw").alias("name"), issue.alias("issue"))
            .where(F.col("issue").isNotNull()))


def nested_names(dictionary: DataFrame) -> DataFrame:
    """outer, inner, at: pairs of names where inner lies inside outer.

    Every substring of every name is generated with its start position and
    joined on equality with the dictionary: an equi-join, no pairing of all
    names with all names.  at is the first start, 1-based.
    """
    names = dictionary.select("name").distinct()
    subs = (names.select(F.col("name").alias("outer"),
                         F.posexplode(F.sequence(F.lit(1), F.length("name"))).alias("i", "at"))
            .select("outer", "at",
                    F.explode(F.sequence(F.lit(1), F.length("outer") - F.col("at") + 1)).alias("len"))
            .select("outer", "at", F.substring("outer", F.col("at"), F.col("len")).alias("inner")))
    return (subs.join(names.withColumnRenamed("name", "inner"), "inner", "left_semi")
            .where(F.col("inner") != F.col("outer"))
            .groupBy("outer", "inner").agg(F.min("at").cast("int").alias("at")))


def letter_words(line):
    """Maximal runs of Unicode letters of a line, in order."""
    return F.regexp_extract_all(line, F.lit(r"\p{L}+"), 0)


def derived_dictionary(lines: DataFrame, doc_col: str = "doc", line_col: str = "line",
                       min_length: int = 8, min_docs: int = 3, size: int = 500) -> DataFrame:
    """name, docs, place: frequent long words of a corpus, for runs without a name list.

    Words of at least min_length letters found in at least min_docs
    documents, by document count descending then word; the first size of
    them.  The document frequency is aggregated from distinct (word, doc)
    pairs, which are combined map-side before the shuffle.
    """
    long_words = F.array_distinct(F.filter(letter_words(F.col(line_col)),
                                           lambda w: F.length(w) >= min_length))
    words = lines.select(doc_col, F.explode(long_words).alias("name"))
    counts = (words.distinct().groupBy("name").agg(F.count("*").alias("docs"))
              .where(F.col("docs") >= min_docs))
    top = counts.orderBy(F.desc("docs"), F.asc("name")).limit(size)
    order = Window.orderBy(F.desc("docs"), F.asc("name"))
    return top.select("name", "docs", F.row_number().over(order).cast("int").alias("place"))
