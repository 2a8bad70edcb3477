"""The session's shared folder for checkpoints."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tempest.session import checkpoint_root


def share_checkpoints(spark: SparkSession) -> None:
    """Let ``DataFrame.checkpoint`` write to the folder that the session names."""
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
