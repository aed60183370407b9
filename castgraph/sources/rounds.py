"""Round-by-round state of the iterative jobs, written as a table.

Each round is written below ``<root>/iteration=<t>/`` and read back before the
next round runs.  That cuts the lineage (a lost executor recomputes at most
one round), keeps every round for inspection, and lets a stopped job resume
from its last complete round.  A round that broke off while it was written is
never read; it is written again beside what is left of it, as the next attempt.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.session import new_run_dir
from castgraph.sources.folders import numbered_folders


class RoundStore:
    """Parquet folder holding one partition per saved round.

    Given the folder of a stopped run, it goes on with that run's rounds.  A store
    belongs to one graph: what a run prepared from its edges is kept there too.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, job: str = "rounds"):
        self.spark = spark
        self.root = root or new_run_dir(spark, job)

    def path(self, iteration: int) -> str:
        return posixpath.join(self.root, f"iteration={iteration}")

    def next_attempt(self, iteration: int) -> str:
        """The folder that a write of this round goes to."""
        tried = numbered_folders(self.spark, self.path(iteration), "attempt=")
        return posixpath.join(self.path(iteration), f"attempt={max(tried, default=-1) + 1}")

    def _complete(self, iteration: int) -> str | None:
        """The folder of this round's latest finished write."""
        tried = numbered_folders(self.spark, self.path(iteration), "attempt=")
        done = [attempt for attempt, finished in tried.items() if finished]
        return posixpath.join(self.path(iteration), f"attempt={max(done)}") if done else None

    def last_round(self, limit: int) -> int | None:
        """The highest round up to limit that is saved completely."""
        saved = sorted(numbered_folders(self.spark, self.root, "iteration="), reverse=True)
        return next((t for t in saved if t <= limit and self._complete(t)), None)

    def save(self, df: DataFrame, iteration: int) -> DataFrame:
        """Write the state of a round and return it read back."""
        path = self.next_attempt(iteration)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def load(self, iteration: int) -> DataFrame:
        path = self._complete(iteration)
        if path is None:
            raise ValueError(f"round {iteration} is not saved completely in {self.root}")
        return self.spark.read.parquet(path)

    def history(self) -> DataFrame:
        """All saved rounds with an iteration column (INT)."""
        rounds = sorted(numbered_folders(self.spark, self.root, "iteration="))
        paths = [path for path in map(self._complete, rounds) if path]
        df = self.spark.read.option("basePath", self.root).parquet(*paths).drop("attempt")
        cols = [F.col("iteration").cast("int").alias("iteration")] + [
            c for c in df.columns if c != "iteration"]
        return df.select(*cols)


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write df once below the shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = new_run_dir(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
