"""Session helpers: where jobs keep checkpoints and scratch tables.

Jobs read the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``.  In local mode a fresh folder under the system
temporary directory stands in for it; on a cluster, where executors could not
read that, an unset folder is an error.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, creating a local one only when unset.

    ``spark.checkpoint.dir`` cannot be changed on a running session, so an
    unset folder is supplied through ``SparkContext.setCheckpointDir``.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"{CHECKPOINT_CONF} must name a folder that the driver and all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marketlake-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the session's checkpoint folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``."""
    return os.path.join(checkpoint_root(spark), "marketlake", name, uuid.uuid4().hex)
