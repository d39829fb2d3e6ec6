"""Shared scratch space for staged data, taken from the cluster's checkpoint folder.

Staged batches and stream checkpoints must live on storage every executor and
the Spark driver can reach, so they go under ``spark.checkpoint.dir``. When a local
session has none, a folder next to the SQL warehouse is used and registered as the
checkpoint folder; on a cluster that is an error, since executors might not share it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_SUBDIR = "parley-scratch"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering a default when it is unset."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that the whole cluster shares")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    root = f"{warehouse}/_checkpoints"
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path for this run's ``purpose``; not created yet."""
    return f"{checkpoint_root(spark)}/{_SUBDIR}/{purpose}-{uuid.uuid4().hex}"


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder this run created with :func:`new_scratch_path`."""
    if f"/{_SUBDIR}/" not in path:
        raise ValueError(f"refusing to remove a path this library did not create: {path}")
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hadoop_path, True)
