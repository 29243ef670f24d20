"""Session settings and the shared work folder that jobs write into."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on.

    Trip times are wall-clock values without a zone; stream windows need a
    zoned event time, so the session zone is pinned to UTC to make the round
    trip exact.  Adaptive execution stays on so that shuffle partitions are
    coalesced and skewed joins are split at run time.  Partition folders are
    listed by about one task per core, and stream sessions are pre-merged
    before their shuffle.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # List partition folders with about one task per core rather than one
    # task per folder: day-partitioned tables have thousands of folders.
    cores = max(8, _default_parallelism(spark))
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(cores))
    # Merge a micro-batch's rows into sessions inside each input partition before
    # the shuffle, so a busy pickup location ships sessions instead of rows.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    return spark


def _default_parallelism(spark: SparkSession) -> int:
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.default.parallelism", "8") or 8)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables, staging copies and stream checkpoints below it,
    so that every executor sees them and a lost executor loses nothing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example an object-store prefix)"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, unique per call."""
    return f"{shared_root(spark)}/farebox/{name}-{uuid.uuid4().hex[:12]}"


def to_local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path
