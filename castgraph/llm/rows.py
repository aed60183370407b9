"""Row positions and intermediate tables of the corpus operators.

Decisions about documents are made on narrow tables (ids, digests, sizes) and
brought back to the full rows by the row's position in its file.  A position
is never null and never repeated, so rows with a null or repeated doc_id keep
their own decision, and no column of the input can clash with it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castgraph.session import new_run_dir

POSITION = ("__row_file", "__row_index")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df to a fresh folder of the shared checkpoint storage and read it back.

    This cuts the lineage: a lost executor costs one scan of the written table.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def positioned(docs: DataFrame) -> DataFrame:
    """docs with the position of every row in its file as two more columns.

    docs holds rows of a table as read from files (filters and column changes
    are fine).  Rows that come from no file are written to one first.
    """
    file_column, index_column = POSITION

    def add(df: DataFrame) -> DataFrame:
        place = df.metadataColumn("_metadata")
        return df.select("*", F.xxhash64(place["file_path"]).alias(file_column),
                         place["row_index"].alias(index_column))

    try:
        return add(docs)
    except AnalysisException:
        return add(stored(docs, "rows"))


def only(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """The positioned rows whose position is in chosen, without the position columns."""
    return rows.join(chosen.select(*POSITION), list(POSITION), "left_semi").drop(*POSITION)
