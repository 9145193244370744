"""Spark session helpers.

``build_session`` is for command-line use and tests; on a cluster the
session comes from ``spark-submit`` and only ``work_root`` is used.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "deskflow") -> SparkSession:
    """Local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("DESKFLOW_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only in local mode.

    On a cluster ``spark.checkpoint.dir`` names a folder every executor can
    reach; it is used as is.  A local session without the setting gets a
    fresh temporary folder, which is fine because driver and executors share
    one machine.
    """
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return _strip_file_scheme(current)
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="deskflow-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def work_root(spark: SparkSession) -> str:
    """Shared folder under which jobs write tables when no output folder is given."""
    base = spark.conf.get("spark.checkpoint.dir", None) or ensure_checkpoint_dir(spark)
    return _strip_file_scheme(base).rstrip("/")


def fresh_folder(spark: SparkSession, prefix: str) -> str:
    """A new, unique folder name below the shared work root (not created yet)."""
    import uuid

    return f"{work_root(spark)}/deskflow/{prefix}-{uuid.uuid4().hex[:12]}"


def _strip_file_scheme(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path
