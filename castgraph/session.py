"""Session settings and the shared work area of a run.

Every job that keeps state between rounds or writes its text outputs does so
in a fresh folder below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``).  Reading a written round back cuts the lineage,
survives the loss of executors and keeps every round for inspection or a
restart.
"""

from __future__ import annotations

import posixpath
import re
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

# Settings a job of this library expects; the session builder below applies
# them, an existing cluster session is left as it is.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


_shipped: set[str] = set()


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None,
                  app_name: str = "castgraph") -> SparkSession:
    """A session for local runs and tests; clusters bring their own."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session for checkpoints.

    Taken from the running context first, then from ``spark.checkpoint.dir``.
    A local session without either gets a new temporary folder; on a cluster
    the setting is needed, since executors do not see each other's disks.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="castgraph-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def ship_package(spark: SparkSession) -> None:
    """Send this package to the session's Python workers, once per application.

    Functions that run in Python workers import their modules there, so the
    workers need the code also when it was not installed or submitted with the job.
    """
    sc = spark.sparkContext
    if sc.applicationId in _shipped:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="castgraph-")) / "castgraph_package.zip"
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    sc.addPyFile(str(archive))
    _shipped.add(sc.applicationId)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no other run uses, below the shared checkpoint folder."""
    return posixpath.join(checkpoint_root(spark), f"{job}-{uuid.uuid4().hex[:12]}")
