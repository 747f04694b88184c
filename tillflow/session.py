"""Session settings every job relies on, and the shared work folder for written state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs depend on for correct results (UTC wall clock), for scale (AQE), and for
# bounded memory where Python tasks read long texts (bytes in a batch).
_REQUIRED = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}

# Used unless the session names others. A task sorts about ten times the bytes that it reads from a
# shuffle, so smaller shares bound its memory.
_PREFERRED = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC and keep adaptive execution (runtime re-planning, skew splits) on."""
    for key, value in _PREFERRED.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    for key, value in _REQUIRED.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for written state: the session's ``spark.checkpoint.dir``.

    Jobs write tables, reports and stream checkpoints below it, so on a cluster it must name a
    shared file system (HDFS, object store), and a session without one is refused. Only a local
    session that names none gets one, below its warehouse folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        master = spark.conf.get("spark.master", "local")
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(f"{warehouse}/_tillflow_checkpoints")
        path = spark.sparkContext.getCheckpointDir()
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
