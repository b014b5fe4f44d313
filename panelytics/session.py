"""Spark session settings and the shared working folder.

Jobs that store tables or keep streaming state write below one shared folder.
On a cluster that folder is the one named by ``spark.checkpoint.dir`` (it must
be on storage every executor can reach); it is read from the running session
and never replaced.  Only when the session has none and runs in local mode is
a private folder created, which is what tests and laptops need.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job in the package: UTC calendar arithmetic,
# adaptive execution (runtime join selection, partition coalescing and skew
# splitting) and Arrow for the few pandas-based steps.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "panelytics",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session with the package defaults applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Pin the runtime settings the jobs rely on (UTC dates above all)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")


def shared_dir(spark: SparkSession) -> str:
    """Return the shared working folder of the session.

    This is the folder named by ``spark.checkpoint.dir``, or the one given to
    ``setCheckpointDir``.  Spark's own checkpoints go to a folder below it that each
    session names anew; stored tables and stream progress must outlast the session,
    so they stay beside that one.  When none
    is configured and the session runs in local mode, a private folder is
    created and registered as the checkpoint folder.  On a cluster without a
    configured folder this raises, because an executor-local folder would
    lose data when executors go away.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors")
    folder = tempfile.mkdtemp(prefix="panelytics-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/").rpartition("/")[0]


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder below the shared folder for one job run."""
    return f"{shared_dir(spark)}/{purpose}/{uuid.uuid4().hex}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be used by plain Python."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.normpath(path)
