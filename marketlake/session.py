"""Session settings and storage locations used by the jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all day boundaries and file stamps,
# microsecond Parquet timestamps (INT96 gets no filter pushdown), adaptive
# execution for skewed keys and small-side broadcasts measured at run time,
# JSON objects that repeat a key are read like any others (the last value counts),
# and a task that writes rows of a few days keeps a file open for each instead of
# sorting all its rows by day first, which spills; beyond that number it sorts.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "20",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs need to an existing session and return it."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(app_name: str = "marketlake", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """Shared folder for tables the jobs write and for lineage cuts.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh temporary folder, so a cluster job never
    writes to a machine-local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext.getCheckpointDir() and not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root or tempfile.mkdtemp(prefix="marketlake-"))
    return (root or spark.sparkContext.getCheckpointDir()).rstrip("/")


def new_location(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the storage root for one job run."""
    return f"{storage_root(spark)}/marketlake/{name}-{uuid.uuid4().hex[:12]}"
