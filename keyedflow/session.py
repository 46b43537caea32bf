"""Where jobs keep the folders they write: checkpoints, landed tables, lists.

Work folders live under the shared folder the cluster names in
``spark.checkpoint.dir``, so that every executor sees them and a lost executor
can be replaced without losing written data. A session without that setting
gets a fresh temporary folder only when it runs in local mode; on a cluster the
setting is required.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one in local mode."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors before running keyedflow jobs"
        )
    root = tempfile.mkdtemp(prefix="keyedflow-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """Return a new, not yet existing folder path for one run of the job ``name``."""
    root = checkpoint_root(spark)
    path = f"{root}/keyedflow/{name}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        local = path[len("file:"):] if path.startswith("file:") else path
        os.makedirs(os.path.dirname(local), exist_ok=True)
    return path
