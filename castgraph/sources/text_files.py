"""Line-text formats that the stages write and read back.

Formats, one record per line:

* name lists: the names of one novel line joined by one space, then a tab;
  one folder per document.
* pair counts: ``a,b<TAB>n``.
* adjacency: ``name<TAB>d1,w1|d2,w2|...``, neighbours ascending by UTF-8
  bytes, weights with five decimals.
* round state: ``name<TAB>state<TAB>links`` with links as in adjacency.
* ranking: ``rank<TAB>name``; communities: ``label<TAB>m1,m2,...``.

Parsers never fail on a bad row: they return the valid rows and, where a
format has a quarantine, the rejected rows with a reason.  Writers refuse
names holding the format's delimiters instead of writing rows that would
read back differently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.functions.text import (ADJACENCY_DELIMITERS, NAME_LIST_DELIMITERS,
                                      PAIR_DELIMITERS, five_decimals, holds_any,
                                      printed_weight_to_w5)

# A weight as a decimal or as Java prints a double ('0.5', '1.0E-5').
WEIGHT_TEXT = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\z"


def _tabs(value: Column) -> Column:
    return F.length(value) - F.length(F.regexp_replace(value, "\t", ""))


# --------------------------------------------------------------------- inputs

def lines_of(spark: SparkSession, folder: str) -> DataFrame:
    """source_file, value: every line of the text files in a folder and the folders below it."""
    return (spark.read.option("recursiveFileLookup", True).text(folder)
            .select(F.col("_metadata.file_path").alias("source_file"), "value"))


def novel_folder(spark: SparkSession, folder: str) -> DataFrame:
    """line_id, file_name, line_no, line, loaded_at: the lines of a folder of novels.

    A novel is a text file, or a folder file_name=<novel> of several.  Lines end at
    a line feed, a carriage return or both.  line_no grows inside a file but is not
    consecutive, since large files are read in parts.
    """
    lines = spark.read.text(folder)
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    if "file_name" in lines.columns:
        lines = spark.read.schema("value string, file_name string").text(folder)
        name = F.col("file_name")
    number = F.monotonically_increasing_id()
    return lines.select(number.alias("line_id"), name.alias("file_name"), number.alias("line_no"),
                        F.col("value").alias("line"), F.col("_metadata.file_modification_time").alias("loaded_at"))


# ---------------------------------------------------------------- pair counts

def _pair_fields(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("value"), "\t", -1)
    left = F.try_element_at(parts, F.lit(1))
    commas = F.length(left) - F.length(F.regexp_replace(left, ",", ""))
    names = F.split(left, ",", -1)
    count_text = F.try_element_at(parts, F.lit(2))
    return lines.select(
        "source_file", "value",
        _tabs(F.col("value")).alias("tabs"), commas.alias("commas"),
        F.try_element_at(names, F.lit(1)).alias("a"), F.try_element_at(names, F.lit(2)).alias("b"),
        count_text.alias("n_text"),
        F.when(count_text.rlike(r"^[0-9]+\z"), count_text.try_cast("bigint")).alias("n"))


def _pair_reason() -> Column:
    return (F.when(F.length("value") == 0, F.lit("empty"))
            .when(F.col("tabs") == 0, F.lit("no_tab"))
            .when(F.col("tabs") > 1, F.lit("extra_tab"))
            .when((F.col("commas") != 1) | (F.length("a") == 0) | (F.length("b") == 0),
                  F.lit("bad_pair"))
            .when(F.col("n").isNull(), F.lit("bad_count")))


def parse_pairs(lines: DataFrame) -> DataFrame:
    """source_file, src, dst, cnt: one row per valid 'a,b<TAB>n' line."""
    f = _pair_fields(lines)
    return (f.where(_pair_reason().isNull())
            .select("source_file", F.col("a").alias("src"), F.col("b").alias("dst"),
                    F.col("n").alias("cnt")))


def pair_rejects(lines: DataFrame) -> DataFrame:
    """source_file, value, reason for every line that is not a valid pair count."""
    f = _pair_fields(lines).withColumn("reason", _pair_reason())
    return f.where(F.col("reason").isNotNull()).select("source_file", "value", "reason")


def _unwritable_pair() -> Column:
    return holds_any(F.col("src"), PAIR_DELIMITERS) | holds_any(F.col("dst"), PAIR_DELIMITERS)


def refused_pairs(pairs: DataFrame) -> DataFrame:
    """src, dst, cnt, reason: the pairs that pairs_text leaves out."""
    return pairs.where(_unwritable_pair()).select("src", "dst", "cnt", F.lit("delimiter_in_name").alias("reason"))


def pairs_text(pairs: DataFrame) -> DataFrame:
    """src, dst, value = 'src,dst<TAB>cnt'; pairs with a delimiter in a name are refused."""
    return pairs.where(~_unwritable_pair()).select(
        "src", "dst", F.concat(F.col("src"), F.lit(","), F.col("dst"), F.lit("\t"),
                               F.col("cnt").cast("string")).alias("value"))


# ------------------------------------------------------------------ adjacency

def _link_elements(links: Column) -> Column:
    """Non-empty 'dst,weight' elements of a links text."""
    return F.filter(F.split(links, r"\|", -1), lambda x: F.length(x) > 0)


def _parse_links(df: DataFrame, links_col: str) -> DataFrame:
    """Adds elems (array of struct dst, wtext, ok) and links_ok for a links column."""
    elems = F.transform(_link_elements(F.col(links_col)), lambda x: F.struct(
        F.regexp_extract(x, r"(?s)^(.*),([^,]*)\z", 1).alias("dst"),
        F.regexp_extract(x, r"(?s)^(.*),([^,]*)\z", 2).alias("wtext"),
        (F.instr(x, ",") > 0).alias("has_comma")))
    df = df.withColumn("elems", elems)
    ok_all = F.forall("elems", lambda e: e["has_comma"] & e["wtext"].rlike(WEIGHT_TEXT))
    bad_comma = F.exists("elems", lambda e: ~e["has_comma"])
    return df.withColumn("links_ok", ok_all).withColumn("bad_comma", bad_comma)


def _adjacency_fields(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("value"), "\t", -1)
    df = lines.select("source_file", "value", _tabs(F.col("value")).alias("tabs"),
                      F.try_element_at(parts, F.lit(1)).alias("name"), F.try_element_at(parts, F.lit(2)).alias("links"))
    df = _parse_links(df, "links")
    reason = (F.when(F.col("tabs") == 0, F.lit("no_tab"))
              .when(F.col("tabs") > 1, F.lit("extra_tab"))
              .when(F.length("name") == 0, F.lit("empty_name"))
              .when(F.col("bad_comma"), F.lit("no_comma"))
              .when(~F.col("links_ok"), F.lit("bad_weight")))
    return df.withColumn("reason", reason)


def parse_adjacency(lines: DataFrame) -> DataFrame:
    """src, dst, weight, w5: one row per link of every valid adjacency line."""
    f = _adjacency_fields(lines).where(F.col("reason").isNull())
    e = f.select(F.col("name").alias("src"), F.explode("elems").alias("e"))
    weight = F.col("e.wtext").try_cast("double")
    return e.select("src", F.col("e.dst").alias("dst"), weight.alias("weight"),
                    printed_weight_to_w5(weight).alias("w5"))


def adjacency_rejects(lines: DataFrame) -> DataFrame:
    """source_file, value, name, reason for adjacency lines rejected whole."""
    f = _adjacency_fields(lines)
    return f.where(F.col("reason").isNotNull()).select("source_file", "value", "name", "reason")


def adjacency_rows(lines: DataFrame) -> DataFrame:
    """source_file, value, name, reason, dsts (in file order), w5_sum, degree per line."""
    f = _adjacency_fields(lines)
    w5s = F.transform("elems", lambda e: printed_weight_to_w5(e["wtext"].try_cast("double")))
    return f.select("source_file", "value", "name", "reason",
                    F.transform("elems", lambda e: e["dst"]).alias("dsts"),
                    F.aggregate(w5s, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("w5_sum"),
                    F.size("elems").alias("degree"))


def adjacency_text(edges: DataFrame) -> DataFrame:
    """src, value = 'src<TAB>dst,w|...' from edges (src, dst, w5).

    Edges with ',', '|' or a tab in a name are refused; dsts ascend by
    UTF-8 bytes; weights print as integer part, '.', five digits.
    """
    ok = ~(holds_any(F.col("src"), ADJACENCY_DELIMITERS)
           | holds_any(F.col("dst"), ADJACENCY_DELIMITERS))
    kept = edges.where(ok).select("src", "dst", five_decimals(F.col("w5")).alias("w"))
    grouped = kept.groupBy("src").agg(F.array_sort(F.collect_list(F.struct("dst", "w"))).alias("n"))
    links = F.array_join(F.transform("n", lambda x: F.concat(x["dst"], F.lit(","), x["w"])), "|")
    return grouped.select("src", F.concat(F.col("src"), F.lit("\t"), links).alias("value"))


# ----------------------------------------------------------------- name lists

def parse_name_lists(lines: DataFrame) -> DataFrame:
    """doc, names: one row per name-list line, names split on spaces and tabs."""
    doc = F.regexp_replace(F.regexp_replace(F.col("source_file"), r"^out1/", ""), r"-r-[0-9]+\z", "")
    names = F.filter(F.split(F.col("value"), r"[ \t]+", -1), lambda x: F.length(x) > 0)
    return lines.select(doc.alias("doc"), names.alias("names"))


def refused_names(name_lists: DataFrame, refused: tuple[str, ...] = NAME_LIST_DELIMITERS) -> DataFrame:
    """name, mentions: the names that name_lists_text leaves out."""
    names = name_lists.select(F.explode(F.filter("names", lambda x: holds_any(x, refused))).alias("name"))
    return names.groupBy("name").agg(F.count("*").alias("mentions"))


def name_lists_text(name_lists: DataFrame, refused: tuple[str, ...] = NAME_LIST_DELIMITERS) -> DataFrame:
    """doc, line_no, value = names joined by one space plus a tab.

    Names holding a refused character are left out of the written list.  Lists
    that are to be parsed again need the default; a space in a name splits it.
    """
    kept = F.filter("names", lambda x: ~holds_any(x, refused))
    return name_lists.select("doc", "line_no",
                             F.concat(F.array_join(kept, " "), F.lit("\t")).alias("value"))


# ---------------------------------------------------------------- round state

def parse_round_states(lines: DataFrame) -> DataFrame:
    """job, round, name, state, rank, degree, w5_sum, links for valid state lines."""
    parts = F.split(F.col("value"), "\t", -1)
    df = lines.select("job", F.col("round").cast("int").alias("round"),
                      _tabs(F.col("value")).alias("tabs"),
                      F.try_element_at(parts, F.lit(1)).alias("name"), F.try_element_at(parts, F.lit(2)).alias("state"),
                      F.try_element_at(parts, F.lit(3)).alias("links_text"))
    df = _parse_links(df, "links_text")
    rank = F.when(F.col("job") == "rank", F.col("state").try_cast("double"))
    state_ok = (F.when(F.col("job") == "rank",
                       F.col("state").rlike(WEIGHT_TEXT) & rank.isNotNull())
                .when(F.col("job") == "label", F.length("state") > 0)
                .otherwise(F.lit(False)))
    valid = df.where((F.col("tabs") == 2) & state_ok & F.col("links_ok"))
    w5s = F.transform("elems", lambda e: printed_weight_to_w5(e["wtext"].try_cast("double")))
    links = F.transform("elems", lambda e: F.struct(
        e["dst"].alias("dst"), e["wtext"].try_cast("double").alias("weight"),
        printed_weight_to_w5(e["wtext"].try_cast("double")).alias("w5")))
    return valid.select("job", "round", "name", "state", rank.alias("rank"),
                        F.size("elems").cast("bigint").alias("degree"),
                        F.aggregate(w5s, F.lit(0).cast("bigint"), lambda acc, x: acc + x).alias("w5_sum"),
                        links.alias("links"))


# ------------------------------------------------------------------- outputs

def ranking_text(ranking: DataFrame) -> DataFrame:
    """pos, value = rank with six decimals, a tab, the name."""
    return ranking.select("pos", F.concat(F.format_string("%.6f", F.col("rank")), F.lit("\t"),
                                          F.col("name")).alias("value"))


def communities_text(comms: DataFrame) -> DataFrame:
    """label, value = 'label<TAB>members'."""
    return comms.select("label", F.concat(F.col("label").cast("string"), F.lit("\t"),
                                          F.col("members")).alias("value"))


def write_text(df: DataFrame, path: str, order: list | None = None,
               partition_by: str | None = None) -> None:
    """Write the value column as text lines, optionally ordered or one folder per key."""
    out = df
    if order:
        out = out.orderBy(*order)
    if partition_by:
        # Rebalance, not repartition: adaptive execution splits a key that
        # holds a large share of the rows over several writers (several
        # files in its folder) and merges small keys into one task.
        (out.hint("rebalance", partition_by).select(partition_by, "value")
         .write.partitionBy(partition_by).text(path))
    else:
        out.select("value").write.text(path)
