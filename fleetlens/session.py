"""Session settings shared by every job."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

UTC = "UTC"


def build_session(app: str = "fleetlens", master: str | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Time zone is pinned to UTC, adaptive execution re-plans joins and partition counts at run
    time and splits skewed shuffle partitions.  ``extra`` adds or overrides settings.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": UTC,
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session zone to UTC: every timestamp in the jobs is a UTC instant."""
    spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables, from ``spark.checkpoint.dir``.

    On a cluster this must name shared storage.  Only a session in local mode, whose one process is both
    driver and executor, gets a new temporary folder where the setting is missing.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    master = spark.sparkContext.master
    if not root and (master == "local" or master.startswith("local[")):
        root = tempfile.mkdtemp(prefix="fleetlens-")
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that cut lineage need a shared folder")
    return root.rstrip("/")


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under folder ``base`` (local path or URI)."""
    return base.rstrip("/") + "/" + name + ".parquet" if not name.endswith(".parquet") else base.rstrip("/") + "/" + name

