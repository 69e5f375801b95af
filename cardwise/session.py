"""Where jobs keep intermediate and output tables.

Jobs that write (segments, mailing lists, reports, streaming state) need a
folder every executor can reach. The cluster names one in
``spark.checkpoint.dir``; jobs take their working folders under it, one new
sub-folder per run, and never fall back to a machine-local folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: a job that writes must not guess a local path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "cardwise", f"{name}-{uuid.uuid4().hex[:12]}")
