"""Session settings and the shared working folder.

All jobs compute in UTC: message times carry no offset and day boundaries are
UTC days.  Intermediate tables that jobs write (landing tables, changelogs,
layers, stream checkpoints) go under the folder the cluster names in
``spark.checkpoint.dir``, which must be shared storage on a cluster.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def cluster_settings(executor_cores_total: int) -> dict[str, str]:
    """Suggested settings for large clusters reading tens of terabytes.

    Shuffles start wide (about three partitions per core) and adaptive
    execution coalesces them to ~256 MB; scan splits are 256 MB; hot join
    keys are split by adaptive skew handling; state of the live views lives
    in RocksDB rather than on the JVM heap.
    """
    return {
        "spark.sql.shuffle.partitions": str(max(200, 3 * executor_cores_total)),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": "256m",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(app_name: str = "towerlake", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    use_utc(spark)
    return spark


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; every day boundary is a UTC day."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables and stream checkpoints.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh private folder (as in tests); a cluster
    session without it is an error, since executors on other machines could
    not see a machine-local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(HDFS, S3, ABFS, ...) so that written tables survive executor loss")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="towerlake-"))
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    base = shared_dir(spark).rstrip("/")
    return f"{base}/towerlake/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme, for the few places that need a plain path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if path else path
