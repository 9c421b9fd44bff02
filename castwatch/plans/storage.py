"""Where jobs write, and size-checked broadcasts.

Jobs that persist tables write under the session's shared checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage. When the
setting is absent in a local session, as in tests, a fresh local folder is made
and registered, so later jobs of the same session share it. On a cluster, where
executors would each write to their own disk, that is an error.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest row count a join side may have to be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="castwatch-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    The count is a separate, cheap job over an already filtered side; beyond the
    bound the join falls back to a shuffle join chosen by the planner.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
