"""Session settings and shared work folders.

Jobs that must keep files between stages or across restarts (streaming
checkpoints, staged tables, sink folders chosen by the library) place them
under the cluster's shared checkpoint folder, named by the Spark setting
``spark.checkpoint.dir``.  The library never invents a machine-local path.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings every tempest job expects: UTC event time and adaptive execution,
# which coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings tempest relies on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    On a cluster, raises when ``spark.checkpoint.dir`` is unset: a job
    needing durable files must be told where the cluster keeps them.  A
    local-mode session, whose executors share the driver's disk, gets a
    fresh folder of its own, recorded in the session's setting.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        sc = spark.sparkContext
        existing = sc._jsc.sc().getCheckpointDir()
        root = existing.get() if existing.isDefined() else None
        if not root and sc.master.startswith("local"):
            import tempfile

            root = tempfile.mkdtemp(prefix="tempest-local-") + "/checkpoints"
            sc.setCheckpointDir(root)
        if root:
            spark.conf.set(CHECKPOINT_DIR_KEY, root)
    if not root:
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors; "
            "tempest keeps streaming checkpoints and staged tables there"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tempest/{purpose}-{uuid.uuid4().hex[:12]}"
