"""Structured Streaming jobs over novel lines arriving in load order.

The source is a folder of parquet files with the novel line schema, read
with ``readStream``.  The names are found first, in the tasks that read the text;
only lines with a name go on.  Every line id counts once, at its first delivery: the
stream is de-duplicated on ``line_id`` with Spark's stateful
``dropDuplicates``; the state lives in the query's checkpoint, so a copy
delivered after a restart is still dropped.

Pair counts are running totals: the query keeps one total per pair in its state
and nothing else is written, so their size follows the pairs and not the number of
batches.  ``stream_pair_counts`` reads the totals of the last finished batch from
the checkpoint, in any session.

For mentions per hour and first days of pairs each micro-batch is turned into partial
results and written with ``foreachBatch`` to its own folder ``batch=<id>`` of a result
table.  A batch that is replayed after a failure overwrites its own folder, so nothing
is counted twice; the final answer folds all batch folders with an aggregation.

All state lies in RocksDB: on the executors' disks, not in their memory, and after
every batch in the checkpoint, from which a lost executor's share is loaded again.
"""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from castgraph.functions.timeparts import utc_day, utc_hour
from castgraph.operators import cooc, extract

STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

NOVEL_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])


def line_stream(spark: SparkSession, source_dir: str, names: list[str], files_per_batch: int = 1) -> DataFrame:
    """The names of each line of source_dir that has any, as a stream of first deliveries."""
    stream = (spark.readStream.schema(NOVEL_LINE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch)
              .parquet(source_dir))
    return extract.line_matches(stream, names).dropDuplicates(["line_id"])


def _batch_path(table_dir: str, batch_id: int) -> str:
    return posixpath.join(table_dir, f"batch={batch_id}")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started here keep their state in RocksDB; a restarted one keeps what it began with."""
    before = {key: spark.conf.get(key, None) for key in STATE_CONF}
    for key, value in STATE_CONF.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def hourly_partials(lines: DataFrame) -> DataFrame:
    """hour, name, mentions of one batch of first-delivered lines."""
    m = extract.mentions(lines)
    return m.groupBy(utc_hour(F.col("loaded_at")).alias("hour"), "name").agg(
        F.count("*").alias("mentions"))


def first_day_partials(lines: DataFrame) -> DataFrame:
    """src, dst, day, lines: lines of each load day holding both names."""
    ln = lines.withColumn("day", utc_day(F.col("loaded_at")))
    sets = (ln.select("day", F.array_sort(F.array_distinct("names")).alias("items"))
            .where(F.size("items") >= 2))
    firsts = sets.select("day", "items", F.posexplode("items").alias("i", "a"))
    later = F.slice("items", F.col("i") + 2, F.size("items") - F.col("i") - 1)
    pairs = firsts.select("day", "a", F.explode(later).alias("b"))
    counted = pairs.groupBy("a", "b", "day").agg(F.count("*").alias("lines"))
    fwd = counted.select(F.col("a").alias("src"), F.col("b").alias("dst"), "day", "lines")
    back = counted.select(F.col("b").alias("src"), F.col("a").alias("dst"), "day", "lines")
    return fwd.unionByName(back)


PARTIALS = {"hourly": hourly_partials, "first_day": first_day_partials}


def count_pairs(spark: SparkSession, source_dir: str, names: list[str], checkpoint_dir: str,
                files_per_batch: int = 1) -> None:
    """Add every file now in source_dir to the running pair counts and stop; resumes from checkpoint_dir."""
    lines = line_stream(spark, source_dir, names, files_per_batch)
    totals = cooc.unordered_pairs(lines.select(
        F.array_sort(F.array_distinct("names")).alias("items"), F.lit(1).cast("bigint").alias("groups")))
    with state_on_disk(spark):
        (totals.writeStream.format("noop").outputMode("update")
         .option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start().awaitTermination())


def run_stream(spark: SparkSession, source_dir: str, names: list[str], table_dir: str,
               checkpoint_dir: str, kind: str, files_per_batch: int = 1) -> None:
    """Process every file now in source_dir and stop; resumes from checkpoint_dir."""
    build = PARTIALS[kind]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(_batch_path(table_dir, batch_id))

    lines = line_stream(spark, source_dir, names, files_per_batch)
    with state_on_disk(spark):
        (lines.writeStream.foreachBatch(write_batch)
         .option("checkpointLocation", checkpoint_dir)
         .trigger(availableNow=True).start().awaitTermination())


def _partials(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.option("basePath", table_dir).parquet(table_dir).drop("batch")


def stream_pair_counts(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """src, dst, cnt: the running totals that count_pairs keeps in checkpoint_dir.

    The query must have finished a batch.
    """
    kept = spark.read.format("state-metadata").load(checkpoint_dir)
    totals = kept.where("operatorName = 'stateStoreSave'").first()["operatorId"]
    state = spark.read.format("statestore").option("operatorId", totals).load(checkpoint_dir)
    return cooc.mirror(state.select("key.a", "key.b", F.col("value.sum").alias("cnt")))


def stream_hourly_mentions(spark: SparkSession, table_dir: str) -> DataFrame:
    """hour, name, mentions folded over every batch written so far."""
    return _partials(spark, table_dir).groupBy("hour", "name").agg(
        F.sum("mentions").cast("bigint").alias("mentions"))


def stream_first_days(spark: SparkSession, table_dir: str) -> DataFrame:
    """src, dst, first_day, lines_first_day folded over every batch."""
    per_day = _partials(spark, table_dir).groupBy("src", "dst", "day").agg(
        F.sum("lines").alias("lines"))
    first = per_day.groupBy("src", "dst").agg(F.min(F.struct("day", "lines")).alias("f"))
    return first.select("src", "dst", F.col("f.day").alias("first_day"),
                        F.col("f.lines").cast("bigint").alias("lines_first_day"))
