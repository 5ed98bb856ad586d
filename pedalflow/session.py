"""Spark session settings and the shared work folder.

Jobs that must write tables (clean layers, checkpoints, stream state) put
them under the folder named by ``spark.checkpoint.dir``. On a cluster that
setting must point at shared storage; it is read from the session and only
filled in here for local sessions where it is unset.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Let adaptive execution size shuffle partitions by bytes, not by core count.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "pedalflow",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A
    local session without one gets a fresh private folder; a cluster session
    without one is an error, because a machine-local folder is not shared.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pedalflow-"))
    return spark.sparkContext.getCheckpointDir()


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared work folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex[:12]}"


def ensure_context_checkpoint(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared work folder."""
    base = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(base, "rdd-checkpoints"))
