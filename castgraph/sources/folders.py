"""Numbered folders of a table that is written step by step."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession


def numbered_folders(spark: SparkSession, root: str, prefix: str) -> dict[int, bool]:
    """Numbers of the folders <root>/<prefix><number>, each with whether its write was finished.

    Spark marks a finished write with a _SUCCESS file.  A missing root has no folders.
    """
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    path = path_of(root)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if not files.exists(path):
        return {}
    names = [status.getPath().getName() for status in files.listStatus(path)]
    return {int(name.removeprefix(prefix)): files.exists(path_of(posixpath.join(root, name, "_SUCCESS")))
            for name in names if name.startswith(prefix)}
