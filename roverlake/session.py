"""Spark session settings and the shared scratch folder.

Every job in this package is a lazy DataFrame plan.  A few jobs need to
write something first: per-run bound tables that are checked for size
before they are broadcast, and export or ingest outputs.  Those go to a
fresh folder under the cluster's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage that
every executor and the driver can reach.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Session settings the jobs are written for: adaptive execution (runtime
# coalescing, skew splitting, broadcast conversion), UTC for display of
# microsecond times, and Arrow for the few Python steps at file edges.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "roverlake", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    The folder named by the cluster is always used.  Only a local-mode
    session without one gets a private temporary folder, so that tests and
    single-machine runs work; a cluster session without one is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            sc.setCheckpointDir(current)
    if current:
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs")
    local = tempfile.mkdtemp(prefix="roverlake-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def plain_path(path: str) -> str:
    """A ``file:`` URI as a plain path; other paths are returned as given."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def scratch_label() -> str:
    """A new, unique folder name."""
    return uuid.uuid4().hex[:12]


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the checkpoint folder (not created)."""
    root = plain_path(ensure_checkpoint_dir(spark))
    return os.path.join(root, f"roverlake-{label}-{scratch_label()}")


def conf_int(spark: SparkSession, key: str, default: int) -> int:
    """Read an integer setting from the session, falling back to a default."""
    value = spark.conf.get(key, None)
    return int(value) if value not in (None, "") else default


class conf_override:
    """Temporarily set session settings (restored on exit)."""

    def __init__(self, spark: SparkSession, settings: dict[str, str]):
        self.spark = spark
        self.settings = settings
        self.saved: dict[str, str | None] = {}

    def __enter__(self):
        for key, value in self.settings.items():
            self.saved[key] = self.spark.conf.get(key, None)
            self.spark.conf.set(key, value)
        return self

    def __exit__(self, *exc):
        for key, value in self.saved.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
        return False
