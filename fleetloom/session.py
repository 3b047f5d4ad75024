"""Session settings and table access shared by every job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for the document timestamps, AQE for runtime
# re-planning (skewed plates, coalescing the many small shuffle partitions).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "fleetloom", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**JOB_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs depend on (safe on an existing session)."""
    for key, value in JOB_CONF.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a running session
            pass


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for cutting lineage.

    The cluster names it in ``spark.checkpoint.dir``; a job sets its own only when the
    session has none, which happens in local test sessions.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if fallback is None:
        raise RuntimeError("spark.checkpoint.dir is not set; pass a shared folder")
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()
