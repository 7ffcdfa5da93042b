"""Session helpers: a sensible builder and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tonelab", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    The time zone is pinned to UTC because review timestamps are UTC and the
    reports by hour, day and month cut them in UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder and register it with the context.

    The folder comes from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh private folder; a cluster session
    without it is an error, because a machine-local folder does not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tonelab-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path below the checkpoint folder for one run's tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


#: Shuffled bytes that one task of a job reads; word counts take some thirty times as much memory.
TASK_BYTES = 16 << 20
#: What opening a file counts, in bytes read: at most 512 small files go to one task.
OPEN_COST = 256 << 10


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Run the jobs inside in tasks of about ``TASK_BYTES``, so that their memory does not grow with the corpus.

    Spark cuts shuffles finer and still merges the pieces of small inputs, and
    one task reads many small files.  The rows of a very frequent word, which
    meet in one piece when reviews are joined by word, are shared out among
    several tasks.  The session's own settings return afterwards.
    """
    pieces = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    wanted = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
              "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(pieces),
              "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(TASK_BYTES),
              "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
              "spark.sql.files.openCostInBytes": str(OPEN_COST)}
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialised(df: DataFrame, name: str) -> DataFrame:
    """Write a frame once below the checkpoint folder and read it back.

    Later steps reread it instead of running its plan again, a lost executor
    costs nothing, and Spark knows its real size when it chooses a join.
    """
    path = scratch_path(df.sparkSession, name)
    with small_tasks(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
