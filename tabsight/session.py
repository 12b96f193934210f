"""Session helpers: a tuned local session for tests and a shared work folder for jobs."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", app: str = "tabsight", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, if any."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the cluster's checkpoint folder; set ``fallback`` only when none is configured."""
    current = checkpoint_dir(spark)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback


def work_dir(spark: SparkSession) -> str:
    """Shared folder for job outputs and intermediate tables.

    It is the checkpoint folder that the cluster names. A local session without one uses a folder under its
    warehouse location; any other session must name a folder that all executors see.
    """
    base = checkpoint_dir(spark)
    if not base:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/") + "/tabsight-work"


def new_run_dir(spark: SparkSession, name: str, out_dir: str | None = None) -> str:
    """A fresh, never-used folder for one run of job ``name``.

    Jobs write below it with ``errorifexists``: nothing that existed before is replaced.
    """
    root = (out_dir or work_dir(spark)).rstrip("/")
    return f"{root}/{name}/run-{uuid.uuid4().hex[:12]}"
