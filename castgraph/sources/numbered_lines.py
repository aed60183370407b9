"""Lines of text files with their numbers, also from files that are read in several parts.

Spark reads a large file in parts, each in its own task, so no task can count from the
file's first line.  Each part counts its own lines; the lines of all parts before it,
summed in the order of the parts, give the number of its first line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from castgraph.sources.rounds import materialize


def numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """file_name, line_no, line: every line of the text files in a folder, numbered from 1 in its file.

    A file is named by itself, or by its folder file_name=<name> if that holds it alone.
    Lines end at a line feed, a carriage return or both, which are no part of the line.
    Empty lines count; nothing begins after a file's last line end.
    """
    lines = spark.read.text(folder)
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    if "file_name" in lines.columns:
        lines, name = spark.read.schema("value string, file_name string").text(folder), F.col("file_name")
    # Written once, since another read could cut the files into other parts.
    read = materialize(lines.select(
        name.alias("file_name"), F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line")), "lines")
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (read.groupBy("file", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
             .select("file", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    return read.join(parts, ["file", "part"]).select("file_name", (F.col("row") + F.col("shift")).alias("line_no"), "line")
