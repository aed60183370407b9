"""Parquet loaders for the input tables.

Each loader selects only the columns the jobs use, so the scan reads no
other column (``ReadSchema`` in the plan), and filters written after it are
pushed into the parquet reader by Catalyst.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the cluster when the scan gives fewer tasks than cores.

    A table stored as one large row group is read by a single task; the
    text jobs spend their time per row (pattern matching), so such a scan
    is redistributed once.  Scans that already have enough splits, as large
    multi-file tables do, are left untouched.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def novel_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, file_name, line_no, line, loaded_at: one row per delivered line."""
    return spread(read_table(spark, data_dir, "novel_lines",
                             "line_id", "file_name", "line_no", "line", "loaded_at"))


def name_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """entry_no, name: one row per line of the hand-kept name file."""
    return read_table(spark, data_dir, "name_dictionary", "entry_no", "name")


def segmented_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, terms: the terms a word segmenter found in a line."""
    return read_table(spark, data_dir, "segmented_lines", "line_id", "terms")


def name_list_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """source_file, value: lines of the per-document name-list files."""
    return read_table(spark, data_dir, "name_list_lines", "source_file", "value")


def pair_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """source_file, value: lines of the pair-count files."""
    return read_table(spark, data_dir, "pair_count_lines", "source_file", "value")


def adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """source_file, value: lines of the adjacency files."""
    return read_table(spark, data_dir, "adjacency_lines", "source_file", "value")


def round_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """job, round, source_file, value: saved states of the iterative jobs."""
    return read_table(spark, data_dir, "round_states", "job", "round", "source_file", "value")


def lineitem(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "lineitem", *columns)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, text: the shared prose documents."""
    return spread(read_table(spark, data_dir, "documents", "doc_id", "text"))
