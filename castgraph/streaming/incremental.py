"""Keep a stored pair-count table current as load batches arrive or novels are withdrawn.

Every change is a new version below the table's folder and rewrites nothing:

* lines/v=N   the lines it adds (n = 1) or takes away (n = -1), with their names, by load day
* pairs/v=N   what these lines add to the pair counts, written last

A version counts once its pairs are completely written, so a change that broke
off leaves no trace and can be applied again.  The table is the sum of all
versions; every FOLD versions the sum is written to totals/v=N, from which later
reads start.

Copies of a line id are equal rows, so they carry the same load time; a batch is
checked against the lines of its own days only, and the check does not grow with
the history.
"""

from __future__ import annotations

import datetime
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.functions.timeparts import utc_day
from castgraph.operators import cooc, extract
from castgraph.sources.folders import numbered_folders
from castgraph.sources.tables import spread

PAIRS = "src string, dst string, cnt bigint"
LINES = "line_id bigint, doc string, names array<string>, n int, day date"
FOLD = 16


class PairTable:
    """Pair counts and the lines behind them below one folder; opening it finds its last state."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _path(self, kind: str, version: int | None = None) -> str:
        return posixpath.join(self.root, kind, *([] if version is None else [f"v={version}"]))

    def _written(self, kind: str) -> list[int]:
        return sorted(v for v, done in numbered_folders(self.spark, self._path(kind), "v=").items() if done)

    @property
    def version(self) -> int:
        """The last complete version, 0 for a new table."""
        return max(self._written("pairs"), default=0)

    def pairs(self) -> DataFrame:
        """src, dst, cnt: the counts as of the last version."""
        start = max(self._written("totals"), default=0)
        paths = [self._path("totals", start)] if start else []
        paths += [self._path("pairs", v) for v in self._written("pairs") if v > start]
        if not paths:
            return self.spark.createDataFrame([], PAIRS)
        changes = self.spark.read.schema(PAIRS).parquet(*paths)
        return changes.groupBy("src", "dst").agg(F.sum("cnt").alias("cnt")).where("cnt > 0")

    def applied(self) -> DataFrame:
        """line_id, day, doc, names of the lines that are counted now; lines without names are not kept."""
        versions = self._written("pairs")
        if not versions:
            return self.spark.createDataFrame([], LINES).drop("n")
        log = (self.spark.read.schema(LINES).option("basePath", self._path("lines"))
               .parquet(*(self._path("lines", v) for v in versions)))
        return (log.groupBy("line_id", "day")
                .agg(F.first("doc").alias("doc"), F.first("names").alias("names"), F.sum("n").alias("n"))
                .where("n > 0").drop("n"))

    def apply(self, batch_lines: DataFrame, names: list[str], first_day, last_day) -> None:
        """Add novel lines loaded on first_day..last_day (UTC dates); lines already counted add nothing."""
        found = extract.line_names(batch_lines, names).withColumn("day", utc_day(F.col("loaded_at")))
        known = self.applied().where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
        self._publish(found.join(known.select("line_id"), "line_id", "left_anti"), 1)

    def withdraw(self, doc: str) -> None:
        """Take a document's lines out again; they count as never applied."""
        self._publish(self.applied().where(F.col("doc") == doc), -1)

    def _publish(self, lines: DataFrame, n: int) -> None:
        version = max(numbered_folders(self.spark, self._path("lines"), "v="), default=0) + 1
        path = self._path("lines", version)
        (lines.select("line_id", "doc", "names", F.lit(n).alias("n"), "day")
         .write.partitionBy("day").parquet(path))
        changed = cooc.pair_counts(self.spark.read.schema(LINES).parquet(path), "names")
        changed.withColumn("cnt", F.col("cnt") * n).write.parquet(self._path("pairs", version))
        if version - max(self._written("totals"), default=0) >= FOLD:
            self.pairs().write.parquet(self._path("totals", version))


def load_days(novel: DataFrame) -> list:
    """The UTC load days present, ascending (one entry per day)."""
    days = novel.select(utc_day(F.col("loaded_at")).alias("day")).distinct().orderBy("day")
    return [r["day"] for r in days.collect()]


def day_batch(novel: DataFrame, day) -> DataFrame:
    """Lines loaded on one UTC day, as a time range the parquet scan can use."""
    start = datetime.datetime.combine(day, datetime.time(0), tzinfo=datetime.timezone.utc)
    end = start + datetime.timedelta(days=1)
    return novel.where((F.col("loaded_at") >= F.lit(start)) & (F.col("loaded_at") < F.lit(end)))


def merge_daily(novel: DataFrame, names: list[str], table: PairTable) -> DataFrame:
    """Apply every daily batch in date order; the stored table after the last one.

    novel is the table as scanned; each batch is spread over the cluster
    after its day has been selected.
    """
    for day in load_days(novel):
        table.apply(spread(day_batch(novel, day)), names, day, day)
    return table.pairs()


def largest_document(novel: DataFrame) -> str | None:
    """The document with the most lines (distinct line ids), ties to the smallest key."""
    lines = extract.typed_lines(novel).select("doc", "line_id").distinct()
    first = lines.groupBy("doc").count().orderBy(F.desc("count"), "doc").first()
    return first and first["doc"]
