"""Where jobs put what they write.

Output folders live under the shared folder the cluster names in
``spark.checkpoint.dir``; that setting is read from the session and never
invented here.  Every run writes into a new folder of its own, so a job never
replaces or removes anything it did not create in the same run.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession


class NoSharedFolder(RuntimeError):
    pass


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise NoSharedFolder("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def run_id() -> str:
    """Sortable, unique name of one run: UTC time to the nanosecond, then a random suffix."""
    ns = time.time_ns()
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime(ns // 1_000_000_000))
    return f"{stamp}{ns % 1_000_000_000:09d}-{uuid.uuid4().hex[:8]}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    return f"{shared_root(spark)}/pennant/{job}/{run_id()}"
