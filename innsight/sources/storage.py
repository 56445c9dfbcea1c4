"""Where jobs put the tables they write when the caller names no location.

Jobs write under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
read from the session, in a fresh sub-folder per run. Only a local session
without that setting gets a private temporary folder, as tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, setting a private one only for a
    local session that has none."""
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    root = root or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder to write to")
    local = tempfile.mkdtemp(prefix="innsight-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder path for one run of the job named ``label``."""
    return f"{checkpoint_root(spark)}/innsight/{label}-{uuid.uuid4().hex[:12]}"
