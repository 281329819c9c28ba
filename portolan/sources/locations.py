"""Where jobs put tables and progress when the caller gives no explicit location.

Jobs write under the shared folder the cluster names in ``spark.checkpoint.dir``, never into a
machine-local temporary folder, so output and streaming progress survive the loss of an executor
or of the driver's host.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir``; raises if none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder (HDFS, S3, ...) for "
            "job output and streaming progress"
        )
    return root.rstrip("/")


def new_location(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared root, for one run of a job."""
    return posixpath.join(shared_root(spark), f"portolan-{purpose}-{uuid.uuid4().hex[:12]}")
