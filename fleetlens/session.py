"""Session settings and shared output folders.

Jobs that write (sinks, checkpoints, new table versions) take the folder to write
to. Without one they place their files under the folder named by
``spark.checkpoint.dir``, which points at shared storage on a cluster. Only a local
session may leave it out; its files then go to a temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings the jobs rely on: UTC day boundaries, adaptive execution for
# runtime re-planning (partition coalescing, skew-join splitting, broadcast
# conversion of sides that turn out small).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "fleetlens") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


# Temporary folders of local sessions, by application.
_local_roots: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or _local_roots.get(context.applicationId)
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the driver and all executors share")
        root = _local_roots[context.applicationId] = tempfile.mkdtemp(prefix="fleetlens-")
    context.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def output_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """The folder that a job writes to: the one the caller names, or a fresh one under the shared folder."""
    return root or os.path.join(checkpoint_root(spark), job, uuid.uuid4().hex[:12])
