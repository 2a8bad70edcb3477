"""Readings that arrive after their window has closed.

A reading is late when the end of its tumbling window is at or before the
watermark it meets on arrival: the largest timestamp of all readings that
arrived before it (every key counts) minus the allowed disorder.

The running maximum over arrival order is a prefix over the whole input.
It is split into blocks of ``block_size`` arrival numbers: a small table of
per-block maxima gives each block the maximum of all earlier blocks, and a
window inside each block adds the rows before it there.  No task sees more
than one block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def late_readings(
    df: DataFrame,
    order: str = "seq",
    seconds: str = "timestamp",
    window_seconds: int = 10,
    allowed_disorder_seconds: int = 1,
    block_size: int = DEFAULT_BLOCK,
) -> DataFrame:
    """Late readings with ``ts`` and ``lateness_seconds`` (max earlier time minus own)."""
    timed = df.where(F.col(seconds).isNotNull()).withColumn("_b", F.floor(F.col(order) / block_size))
    per_block = timed.groupBy("_b").agg(F.max(seconds).alias("_bmax"))
    # One row per block of arrival numbers; the frame runs over that small table.
    earlier = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_block.select("_b", F.max("_bmax").over(earlier).alias("_before_block"))
    in_block = Window.partitionBy("_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    running = timed.withColumn("_in_block", F.max(seconds).over(in_block))
    joined = running.join(prefix, on="_b")
    seen = F.greatest(F.col("_before_block"), F.col("_in_block"))
    window_end = (F.floor(F.col(seconds) / window_seconds) + 1) * window_seconds
    late = joined.where(seen.isNotNull() & (window_end <= seen - allowed_disorder_seconds))
    return late.select(
        *[c for c in df.columns if c != seconds],
        F.timestamp_seconds(F.col(seconds)).alias("ts"),
        (seen - F.col(seconds)).cast("bigint").alias("lateness_seconds"),
    )
