"""Spark session settings and shared work folders.

All timestamps in this library are UTC instants, so every session must run with the UTC session time
zone; calendar parts and dates would otherwise shift.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "hourcast", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(UTC_SETTINGS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators need to an existing session."""
    for key, value in UTC_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def require_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: calendar parts and dates are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs keep staged rows, stream checkpoints and exported files under it. A cluster must name one; a
    local session, whose tasks all run on one machine, falls back to its warehouse folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.split("[")[0] == "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_hourcast_checkpoints"
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/hourcast/{name}-{uuid.uuid4().hex[:12]}"
