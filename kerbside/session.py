"""Spark session helpers shared by the command line and the tests."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(app_name: str = "kerbside", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach; it is
    only filled in here (with a fresh local folder) when the session has none and
    runs in one process, as in a local run or a test.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not (master == "local" or master.startswith("local[")):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and every executor share")
    folder = tempfile.mkdtemp(prefix="kerbside-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def hand_over_in_small_batches(spark: SparkSession, most_bytes: int = 8 << 20) -> None:
    """Let the session pass tables to Python in batches of so many bytes, not of thousands of long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(most_bytes))


def size_tasks(spark: SparkSession, path: str, scan_bytes: int = 32 << 20, shuffle_bytes: int = 8 << 20) -> None:
    """Let the session's tasks stay small when it reads the table at ``path``, however large that is.

    Scans are cut into parts of at most ``scan_bytes``, and shuffles begin with a partition for each
    ``shuffle_bytes`` of the table; Spark joins those that turn out small.  Smaller parts and
    more partitions that the session has already are kept.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    size = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
    if jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(spark.conf.get("spark.sql.files.maxPartitionBytes")) > scan_bytes:
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(scan_bytes))
    first = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if size // shuffle_bytes > int(spark.conf.get(first, None) or spark.conf.get("spark.sql.shuffle.partitions")):
        spark.conf.set(first, str(size // shuffle_bytes))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint directory for a job's own tables."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")
