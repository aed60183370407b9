"""Stage one: find the dictionary names in every line of the novels.

The dictionary is compiled into one pattern (see ``functions.matching``) and
applied with ``regexp_extract_all`` inside the scan's task, so the text of a
line never leaves the task that read it.  Re-delivered copies of a line are
merged after extraction, on the small name arrays, instead of shuffling the
text: copies are equal, so merging before or after gives the same rows.
Copies are equal in every column, so they are merged with ``distinct``,
a hash aggregation on the row itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.functions.evaluation import once
from castgraph.functions.joins import bounded_broadcast
from castgraph.functions.matching import dictionary_pattern
from castgraph.functions.text import doc_key, strip_final_cr
from castgraph.operators.dictionary import letter_words
from castgraph.sources.rounds import materialize


def dictionary_names(dictionary: DataFrame) -> list[str]:
    """The cleaned names as a list, from which the driver builds the pattern."""
    return [r["name"] for r in dictionary.select("name").collect()]


def typed_lines(novel: DataFrame) -> DataFrame:
    """line_id, doc, line_no, line, loaded_at, with copies still present.

    The document key drops one final '.txt' or '.TXT'; a final carriage
    return is not part of the line.  Null lines are kept here (they hold no
    name) so that loading checks can see them.
    """
    return novel.select("line_id", doc_key(F.col("file_name")).alias("doc"), "line_no",
                        strip_final_cr(F.col("line")).alias("line"), "loaded_at")


def repeated_deliveries(novel: DataFrame) -> DataFrame:
    """line_id, copies: the line ids delivered more than once."""
    return novel.groupBy("line_id").agg(F.count("*").alias("copies")).where("copies > 1")


def doc_lines(novel: DataFrame, repeats: DataFrame) -> DataFrame:
    """line_id, doc, line_no, line: one row per distinct line_id with a line.

    repeats holds the line ids delivered more than once; only their rows are
    merged, all other texts stay where they were read.
    """
    lines = typed_lines(novel).where(F.col("line").isNotNull()).select("line_id", "doc", "line_no", "line")
    ids = repeats.select("line_id")
    return lines.join(ids, "line_id", "left_anti").unionByName(
        lines.join(ids, "line_id", "left_semi").distinct())


def doc_names(novel: DataFrame) -> DataFrame:
    """file_name, doc: the document key of every file name."""
    files = novel.select("file_name").distinct()
    return files.select("file_name", doc_key(F.col("file_name")).alias("doc"))


def line_matches(novel: DataFrame, names: list[str], keep_text: bool = False) -> DataFrame:
    """line_id, doc, line_no, loaded_at, chars, names per delivered line with a mention.

    names lists the matches of the line in text order, repeats kept: at each
    position the longest dictionary name, Latin names not inside Latin words.
    Re-delivered copies are still present; callers merge them after choosing
    their columns, so the scan reads no column they do not use.
    """
    pattern = dictionary_pattern(names)
    lines = typed_lines(novel)
    found = F.regexp_extract_all(F.col("line"), F.lit(pattern), 0)
    cols = ["line_id", "doc", "line_no", "loaded_at",
            F.length("line").cast("bigint").alias("chars")]
    if keep_text:
        cols.append("line")
    # Computed once: the filter below would otherwise copy the match into
    # itself and run it a second time, before the rows are spread.
    matched = (lines.where(F.col("line").isNotNull())
               .select(*cols, once(found).alias("names")))
    return matched.where(F.size("names") > 0)


def line_names(novel: DataFrame, names: list[str], keep_text: bool = False) -> DataFrame:
    """line_matches with copies merged: one row per distinct line_id."""
    return line_matches(novel, names, keep_text).distinct()


def line_name_sets(novel: DataFrame, names: list[str]) -> DataFrame:
    """line_id, names: one row per distinct line_id with a mention.

    Copies of a line are equal rows, so merging on these two columns merges
    them; the scan reads only the line id and the text.
    """
    return line_matches(novel, names).select("line_id", "names").distinct()


def mentions(line_names_df: DataFrame) -> DataFrame:
    """doc, line_no, pos, name (+ line_id, loaded_at): one row per match."""
    return line_names_df.select(
        "line_id", "doc", "line_no", "loaded_at",
        F.posexplode("names").alias("p", "name")
    ).select("line_id", "doc", "line_no", "loaded_at",
             (F.col("p") + 1).cast("int").alias("pos"), "name")


def token_mentions(novel: DataFrame, dictionary: DataFrame, dictionary_rows: int) -> DataFrame:
    """doc, line_no, pos, name: words (runs of letters) equal to a dictionary name.

    pos counts all words of the line.  The word table is matched against
    the dictionary in the scan's tasks when the dictionary is small enough to
    broadcast; copies of a line are merged on the matches only.
    """
    words = (typed_lines(novel).where(F.col("line").isNotNull())
             .select("line_id", "doc", "line_no",
                     F.posexplode(letter_words(F.col("line"))).alias("p", "name")))
    names = bounded_broadcast(dictionary.select("name"), dictionary_rows)
    return (words.join(names, "name", "left_semi").distinct()
            .select("doc", "line_no", (F.col("p") + 1).cast("int").alias("pos"), "name"))


def name_lists(line_names_df: DataFrame) -> DataFrame:
    """doc, line_no, names: per line with a mention, names in text order."""
    return line_names_df.select("doc", "line_no", "names")


def doc_name_counts(line_names_df: DataFrame) -> DataFrame:
    """doc, lines_with_names, mentions, distinct_names: one row per document."""
    per_name = (mentions(line_names_df).groupBy("doc", "name")
                .agg(F.count("*").alias("n")))
    by_names = per_name.groupBy("doc").agg(F.sum("n").alias("mentions"),
                                            F.count("*").alias("distinct_names"))
    by_lines = (line_names_df.select("doc", "line_no").distinct()
                .groupBy("doc").agg(F.count("*").alias("lines_with_names")))
    return by_lines.join(by_names, "doc").select(
        "doc", "lines_with_names", F.col("mentions").cast("bigint"), "distinct_names")


def name_frequency(line_names_df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """name, mentions, lines, docs for every dictionary name, zero when unseen."""
    per_line = (mentions(line_names_df).groupBy("name", "doc", "line_no")
                .agg(F.count("*").alias("n")))
    per_doc = per_line.groupBy("name", "doc").agg(F.sum("n").alias("n"), F.count("*").alias("l"))
    per_name = per_doc.groupBy("name").agg(F.sum("n").alias("mentions"), F.sum("l").alias("lines"),
                                            F.count("*").alias("docs"))
    return (dictionary.select("name").join(per_name, "name", "left")
            .select("name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("mentions", "lines", "docs")]))


def crowded_lines(line_names_df: DataFrame, max_names: int = 50) -> DataFrame:
    """line_id, doc, line_no, k, pairs, chars for lines naming more than max_names names."""
    k = F.size(F.array_distinct("names")).cast("bigint")
    return (line_names_df.select("line_id", "doc", "line_no", k.alias("k"), "chars")
            .where(F.col("k") > max_names)
            .select("line_id", "doc", "line_no", "k", (F.col("k") * (F.col("k") - 1)).alias("pairs"), "chars"))


def _prefix_layers(names: list[str]) -> list[list[str]]:
    """Split names into layers in which no name is a prefix of another."""
    present = set(names)
    depth = {}
    for n in sorted(present, key=len):
        depth[n] = sum(1 for i in range(1, len(n)) if n[:i] in present)
    layers: dict[int, list[str]] = {}
    for n, d in depth.items():
        layers.setdefault(d, []).append(n)
    return [layers[d] for d in sorted(layers)]


def _occurrences(text, layers: list[list[str]], latin_guards: bool):
    """Every place where a name occurs in text, as an array of names, nested and overlapping ones included.

    Each prefix-free layer is searched with a zero-width pattern, which reports
    the one name of the layer that starts at a position.
    """
    found = [F.regexp_extract_all(text, F.lit("(?=(" + dictionary_pattern(layer, latin_guards) + "))"), 1)
             for layer in layers]
    return F.concat(*found) if found else F.array().cast("array<string>")


def unmatched_names(novel: DataFrame, dictionary: DataFrame, names: list[str]) -> DataFrame:
    """name, shadowed: dictionary names without a mention.

    shadowed is true when the name does occur as plain text, and each time
    inside a longer match or a Latin word.  An occurrence that only overlaps a
    match is not shadowed: a name then occurs more often in the lines (Latin words
    aside) than inside the names matched there.
    """
    layers = _prefix_layers([n for n in names if n])
    line = F.col("line")

    def marked(found, kind: str):
        return F.transform(found, lambda n: F.struct(n.alias("name"), F.lit(kind).alias("kind")))

    found = typed_lines(novel).where(line.isNotNull()).select(F.inline(F.concat(
        marked(F.regexp_extract_all(line, F.lit(dictionary_pattern(names)), 0), "match"),
        marked(_occurrences(line, layers, latin_guards=False), "text"),
        marked(_occurrences(line, layers, latin_guards=True), "free"))))
    counts = materialize(found.groupBy("name").agg(
        *[F.count_if(F.col("kind") == k).alias(k) for k in ("match", "text", "free")]), "name_occurrences")
    inside = (counts.where("match > 0")
              .select("match", F.explode(_occurrences(F.col("name"), layers, latin_guards=True)).alias("name"))
              .groupBy("name").agg(F.sum("match").alias("inside")))
    zero = F.lit(0)
    return (dictionary.select("name").join(counts, "name", "left").join(inside, "name", "left")
            .where(F.coalesce("match", zero) == 0)
            .select("name", ((F.coalesce("text", zero) > 0)
                             & (F.coalesce("free", zero) <= F.coalesce("inside", zero))).alias("shadowed")))
