"""Event-time group windows: tumbling and hopping counts and means.

Windows are ``[start, start + size)`` aligned to the epoch; a hopping window
starts every ``slide``.  Spark's ``window(ts, size, slide)`` takes the size
first and expands each row into the two or three windows holding it; empty
windows give no row.  Counts over a table are shuffled by key and window, which
spreads a busy key over its windows; means are aggregated partially first.

On a stream with a watermark the same plan emits each window once, when the
watermark passes its end, in append mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: About how many rows of a table one task counts, so that its memory doesn't grow with the table.
ROWS_PER_TASK = 1 << 18


def window_count(
    df: DataFrame,
    size: str = "10 seconds",
    slide: str | None = None,
    key: str = "id",
    ts: str = "ts",
    rows: str | None = None,
) -> DataFrame:
    """Per key and window: ``key, cnt, window_end``; ``cnt`` counts non-null keys.

    ``rows`` names one more column, with the number of rows in the window, null keys too.
    """
    win = (F.window(ts, size, slide) if slide else F.window(ts, size)).alias("window")
    timed = df.where(F.col(ts).isNotNull())
    if df.isStreaming:
        grouped = timed.groupBy(F.col(key), win)
    else:
        # Short windows hold few rows of a key, so counting before the shuffle would only fill memory.
        tasks = timed.count() // ROWS_PER_TASK + 1
        grouped = timed.select(key, win).repartition(tasks, key, "window").groupBy(key, "window")
    counted = grouped.agg(F.count(key).alias("cnt"), *([F.count("*").alias(rows)] if rows else []))
    return counted.select(key, "cnt", F.col("window.end").alias("window_end"), *([rows] if rows else []))


def window_count_avg(
    df: DataFrame,
    size: str = "1 hour",
    key: str = "id",
    ts: str = "ts",
    value: str = "temperature",
) -> DataFrame:
    """Per key and tumbling window: start, end, count of non-null keys and mean."""
    grouped = df.where(F.col(ts).isNotNull()).groupBy(F.col(key), F.window(ts, size).alias("window"))
    return grouped.agg(F.count(key).alias("cnt"), F.avg(value).alias("avg_temperature")).select(
        key,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "cnt",
        "avg_temperature",
    )


def hop_count_sql(view: str, size_seconds: int = 10, slide_seconds: int = 4) -> str:
    """The hopping count as a Spark SQL statement over a named view."""
    return (
        f"SELECT id, count(id) AS cnt, window.end AS window_end FROM {view} "
        f"GROUP BY id, window(ts, '{size_seconds} seconds', '{slide_seconds} seconds')"
    )
