"""Folders for the tables a job writes.

Jobs that write (the loaders, the sinks, the run history) put their tables
under the session's checkpoint folder, ``spark.checkpoint.dir``: on a cluster
that is shared storage every executor can reach. Each call takes a new
subfolder, so runs never overwrite one another. Only a local session with no
checkpoint folder configured gets a fresh temporary one, set on the session.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a temporary one."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="farebox-checkpoints-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the checkpoint folder for one job's tables."""
    return os.path.join(checkpoint_folder(spark), f"{label}-{uuid.uuid4().hex}")
