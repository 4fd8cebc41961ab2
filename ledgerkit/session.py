"""Session-level helpers: shared scratch locations and plan settings.

Intermediate tables (staged batches, written-and-reread tables, streaming
checkpoints) live under the folder the cluster names in
``spark.checkpoint.dir``, which is shared by all executors, so a lost
executor never takes an intermediate result with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def is_local(master: str) -> bool:
    """Whether driver and executors are one process, and so share their folders."""
    return master == "local" or master.startswith("local[")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` or the SparkContext's checkpoint folder;
    only when a local session names neither, a fresh folder is made and registered as
    the checkpoint folder. On a cluster, executors would not see it: that is an error.
    """
    root = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root and not is_local(spark.sparkContext.master):
        raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that the driver and all executors share")
    if not root:
        # ``spark.checkpoint.dir`` is a core setting that a running session cannot
        # change, so the fresh folder is registered with the SparkContext instead.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerkit-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/ledgerkit/{label}-{uuid.uuid4().hex[:12]}"


def join_path(base: str, name: str) -> str:
    """``base`` plus ``name`` with exactly one separator."""
    return f"{base.rstrip('/')}/{name}"
