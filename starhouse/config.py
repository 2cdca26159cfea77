"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Session key naming the root folder under which warehouses are stored when a
# caller does not pass one. Falls back to a folder inside the Spark SQL
# warehouse directory, which a cluster points at shared storage.
WAREHOUSE_CONF = "spark.starhouse.warehouse.dir"

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed shuffle partitions;
# ANSI mode makes 32-bit overflow fail instead of wrapping; UTC keeps dates
# independent of the machine's zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Let Spark delete checkpoint files once the DataFrames using them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def spark_session(
    app_name: str = "starhouse",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which warehouses live when the caller names none."""
    root = spark.conf.get(WAREHOUSE_CONF, None)
    if root:
        return root
    base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/starhouse"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder the session names, if any."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    named = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir()
    return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set ``fallback`` only when none is named.

    ``fallback`` should be on storage every executor shares (for example a
    folder inside the warehouse), never a machine-local temporary folder.
    """
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()


def join_path(root: str, *parts: str) -> str:
    """Join storage path parts without touching a URI scheme."""
    if "://" in root or root.startswith("file:"):
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)
