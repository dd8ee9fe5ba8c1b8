"""Spark session settings and the shared folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# splits skewed partitions at run time; timestamps carry no time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "stockflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written tables and stream checkpoints.

    It is the session's checkpoint folder (``spark.checkpoint.dir``). Only a
    local-mode session without one gets a fresh temporary folder; on a cluster
    a missing setting is an error, since a machine-local folder would not be
    visible to the executors.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach (for example on HDFS or an object store)")
    local = tempfile.mkdtemp(prefix="stockflow-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(shared_dir(spark), "stockflow-runs",
                        f"{label}-{stamp}-{uuid.uuid4().hex[:8]}")
