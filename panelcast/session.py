"""Session helpers: recommended settings and the shared folder jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "panelcast",
                  driver_memory: str = "8g", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    ``driver_memory`` only takes effect when this call starts the JVM (in local mode the driver
    also runs the tasks).
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, written tables and saved models.

    It is the cluster's ``spark.checkpoint.dir``. When that is unset and Spark runs in local mode, a
    fresh local folder is made and registered as the checkpoint directory; on a cluster an unset
    setting is an error, because a machine-local folder is not visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        base = configured
    else:
        base = spark.sparkContext.getCheckpointDir()
        if not base:
            master = spark.sparkContext.master
            if not master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
            base = tempfile.mkdtemp(prefix="panelcast-")
            spark.conf.set("spark.checkpoint.dir", base)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared folder, for one job's outputs."""
    return f"{shared_dir(spark)}/panelcast-runs/{job}-{uuid.uuid4().hex[:12]}"


BATCH_ROWS = 1_000
"""Rows with whole texts that a Python worker is given at a time."""


@contextmanager
def small_batches(spark: SparkSession, rows: int = BATCH_ROWS) -> Iterator[None]:
    """Jobs that run inside hand Python workers at most ``rows`` rows at a time; the setting is put back afterwards."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark uses for it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def publish(spark: SparkSession, name: str, folder: str) -> str:
    """Make a finished ``folder`` known under ``name`` in one step; returns the folder that is known there.

    The pointer is written aside and then renamed, so a job that stops earlier leaves nothing behind
    under the name. Where two jobs finish at once, either result may stay, and it is whole.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(name).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    aside = path(f"{name}.{uuid.uuid4().hex}")
    stream = fs.create(aside)
    stream.write(bytearray(folder.encode()))
    stream.close()
    if not fs.exists(path(name)):
        fs.rename(aside, path(name))
    return published(spark, name) or folder


def published(spark: SparkSession, name: str) -> str | None:
    """The folder known under ``name``, if any."""
    return spark.read.text(name).first()[0] if path_exists(spark, name) else None


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used by Python file APIs."""
    return path[len("file:"):] if path.startswith("file:") else path


__all__ = ["build_session", "shared_dir", "new_run_dir", "small_batches", "path_exists", "publish", "published", "local_path", "RECOMMENDED_CONF"]
