"""Session settings the library relies on, and where jobs keep their state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Tweet times are UTC wall-clock: calendar days, ISO formatting and range
# literals are all evaluated in UTC.  Parquet timestamps are written as
# INT64 microseconds so that row-group statistics can skip data.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job of the library assumes."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    return current or None


def work_root(spark: SparkSession) -> str:
    """Shared folder for stream checkpoints and written tables.

    It is read from the session (``spark.checkpoint.dir``), never invented,
    because on a cluster it must be storage that every executor can reach.
    """
    root = checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs "
            "that write tables or keep stream state"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
