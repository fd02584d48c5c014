"""Session helpers: where jobs keep the tables they write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach.
    Only a local-mode session without the setting gets a private folder,
    which is then registered as its checkpoint directory.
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
            "(for example an object-store or HDFS folder)"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="encore-"))
    return sc.getCheckpointDir()


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/encore/{name}-{uuid.uuid4().hex[:12]}"
