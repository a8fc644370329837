"""Session construction and shared-storage scratch folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Arrow batches for pixel tables: a decoded 1080p frame is ~6 MB, so keep batches short.
PIXEL_BATCH_ROWS = 64


def build_session(master: str | None = None, app_name: str = "veilframe",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the library's jobs.

    AQE re-plans joins and coalesces partitions at runtime, the session time zone is
    UTC (all timestamps in the tables are UTC), and Arrow batches are short because
    frame rows carry whole pictures.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.execution.arrow.maxRecordsPerBatch": str(PIXEL_BATCH_ROWS),
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def task_count(spark: SparkSession) -> int:
    """Tasks for work that is heavy but whose rows are small, which adaptive execution would put into a few tasks."""
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder named by the cluster (``spark.checkpoint.dir``) or set on the context."""
    return (spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir); when neither is
    set, a folder below ``spark.sql.warehouse.dir`` is used and set on the context.  Jobs
    that cut lineage or stage intermediate tables write only below this folder, never to
    a machine-local temporary folder.
    """
    root = configured_checkpoint_dir(spark)
    if not root:
        # unset: use a folder in the warehouse, the cluster's shared table storage
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_veilframe_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return (spark.sparkContext.getCheckpointDir() or root).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name below the checkpoint root for one job's staging."""
    return f"{checkpoint_root(spark)}/veilframe-{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession, default: str) -> str:
    """Use the session's checkpoint folder; set ``default`` only when it has none (tests)."""
    current = configured_checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    os.makedirs(default, exist_ok=True)
    spark.sparkContext.setCheckpointDir(default)
    return spark.sparkContext.getCheckpointDir() or default
