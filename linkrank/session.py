"""Session helpers: the shared working folder and fresh output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, taken from ``spark.checkpoint.dir``.

    Checkpoints and job outputs go below it, so they survive the loss of an
    executor.  Only a local-mode session without the setting gets a fresh
    folder of its own; a cluster session without it is an error, because a
    machine-local folder would not be visible to the other nodes.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by all executors"
            )
        configured = tempfile.mkdtemp(prefix="linkrank-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/outputs/{name}-{uuid.uuid4().hex}"


def partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to co-partition state."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
