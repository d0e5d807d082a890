"""Shared-folder settings read from the caller's session.

Jobs that must outlive a lost executor (iterative algorithms, restartable
sweeps, versioned outputs) write under the folder the cluster names in
``spark.checkpoint.dir``. The library never invents a machine-local folder:
when the setting is missing it refuses to run those jobs.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session settings."""
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not base:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach")
    return base.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make RDD/Dataset checkpoints (ALS, ``DataFrame.checkpoint``) use the shared folder."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(shared_dir(spark))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder path for one run of ``job`` under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/ratewright/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
