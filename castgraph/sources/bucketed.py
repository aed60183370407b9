"""Tables that stay partitioned on disk by the columns they are joined on.

A bucketed table is read in the partitions it was written in, so joins on its bucket
columns do not shuffle it again: not in the next round, not after an executor is lost,
and not in another session.  (A session with more shuffle partitions than the table has
buckets may still choose to shuffle it.)  Spark looks for buckets in its catalog and not
in the files, so they are noted in a folder beside the files.  The catalog holds a table
only while it is written or opened.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession

from castgraph.sources.folders import numbered_folders

NOTE = "path string, fields string, buckets int, columns array<string>"


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _new_name() -> str:
    return f"castgraph_{uuid.uuid4().hex}"


def write_bucketed(df: DataFrame, root: str, buckets: int, columns: list[str]) -> DataFrame:
    """Write df to a new folder below root in so many buckets by columns, one file each, and open it."""
    spark, name = df.sparkSession, _new_name()
    path = posixpath.join(root, uuid.uuid4().hex)
    (df.repartition(buckets, *columns).write.format("parquet").bucketBy(buckets, *columns)
     .option("path", path).saveAsTable(name))
    spark.sql(f"DROP TABLE {name}")  # takes the name out of the catalog; the files stay
    fields = ", ".join(f"{_quoted(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
    # Numbered like the attempts at a round: one without its mark of success is not read.
    attempt = max(numbered_folders(spark, root, "note="), default=-1) + 1
    spark.createDataFrame([(path, fields, buckets, columns)], NOTE).coalesce(1).write.parquet(
        posixpath.join(root, f"note={attempt}"))
    return open_bucketed(spark, root)


def open_bucketed(spark: SparkSession, root: str) -> DataFrame | None:
    """The table last written below root, or None if none was finished."""
    finished = [n for n, done in numbered_folders(spark, root, "note=").items() if done]
    if not finished:
        return None
    note = spark.read.schema(NOTE).parquet(posixpath.join(root, f"note={max(finished)}")).first()
    name, by = _new_name(), ", ".join(map(_quoted, note["columns"]))
    place = note["path"].replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({note['fields']}) USING parquet CLUSTERED BY ({by}) "
              f"INTO {note['buckets']} BUCKETS LOCATION '{place}'")
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table
