"""Spellings of names that exact matching misses: another case or another Unicode form."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.functions.joins import bounded_broadcast
from castgraph.operators.extract import typed_lines
from castgraph.session import ship_package
from castgraph.sources.rounds import materialize

# Letters with their combining marks.
WORD = r"[\p{L}\p{M}]+"


def _folded(words: pd.Series) -> pd.Series:
    return words.str.normalize("NFC").str.lower()


def missed_spellings(novel: DataFrame, dictionary: DataFrame) -> DataFrame:
    """name, spelling, uses, lines: words that equal a name but for case or Unicode form and are no name themselves.

    Only different words pass through Python, which knows the Unicode forms; the
    lines are then searched for the few spellings found.
    """
    ship_package(novel.sparkSession)
    folded = F.pandas_udf(_folded, "string")
    words = (typed_lines(novel).where(F.col("line").isNotNull())
             .select("line_id", F.posexplode(F.regexp_extract_all("line", F.lit(WORD), 0)).alias("pos", "spelling")))
    names = dictionary.select("name")
    other = words.select("spelling").distinct().join(names, F.col("spelling") == F.col("name"), "left_anti")
    alike = materialize(other.withColumn("key", folded("spelling"))
                        .join(names.withColumn("key", folded("name")), "key").select("name", "spelling"), "spellings")
    wanted = bounded_broadcast(alike.select("spelling").distinct(), alike.count())
    uses = (words.join(wanted, "spelling", "left_semi").distinct().groupBy("spelling", "line_id").count()
            .groupBy("spelling").agg(F.sum("count").alias("uses"), F.count("*").alias("lines")))
    return alike.join(uses, "spelling").select("name", "spelling", "uses", "lines")
