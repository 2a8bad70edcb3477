"""Moving ``ROWS`` frames per key without gathering a key into one task.

A window partitioned by key sends all rows of a key to one task, so a key
holding a third of the data would stall the job.  Here all keys take one way:

1. Rows are counted per key and hour.  Running sums of these counts cut each
   key into chunks of about ``chunk_rows`` rows that follow one another in
   ``(ts, tie)`` order.  An hour that alone holds more is cut by second and by
   blocks of the tie column.  Most keys are one chunk.
2. The last rows of each chunk are carried over its border: copies of them go
   in front of the next chunk's rows.
3. One window over chunks then sees every row's frame, and the copies go.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tempest.operators.keys import with_group_keys

DEFAULT_CHUNK = 1 << 22
#: The table of cuts is broadcast up to so many rows; a larger one is joined as Spark sees fit.
BROADCAST_CUTS = 1 << 16
_LOWEST = -(1 << 63)
_CELL = ["_run", "_second", "_block"]


def _cuts(keyed: DataFrame, group: list[str], chunk_rows: int) -> DataFrame:
    """Per hour of each key with several chunks: the number of its ``_run``, and whether it is ``_dense``.

    Hours of one run form a chunk; a dense hour, always the last of its run, is cut further.
    """
    hours = keyed.groupBy(*group, "_hour").agg(F.count("*").alias("_n"))
    key = Window.partitionBy(*group)
    earlier = F.sum("_n").over(key.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))
    cuts = hours.select(
        *group,
        "_hour",
        F.floor(F.coalesce(earlier, F.lit(0)) / chunk_rows).alias("_run"),
        (F.col("_n") > chunk_rows).alias("_dense"),
        F.sum("_n").over(key).alias("_total"),
    )
    cuts = cuts.where(F.col("_total") > chunk_rows).drop("_total")
    held = cuts.limit(BROADCAST_CUTS + 1).collect()
    if len(held) > BROADCAST_CUTS:
        return cuts
    return F.broadcast(keyed.sparkSession.createDataFrame(held, cuts.schema))


def in_chunks(df: DataFrame, keys: list[str], ts: str, tie: str, chunk_rows: int = DEFAULT_CHUNK) -> tuple[DataFrame, list[str]]:
    """Add the columns that tell a row's chunk; return the frame and the stand-ins for ``keys`` among them.

    ``ts`` is a timestamp or a number of seconds and never null; ``tie`` is an integer.
    """
    keyed, group = with_group_keys(df, keys)
    second = F.col(ts)
    if dict(df.dtypes)[ts].startswith("timestamp"):
        second = F.floor(F.unix_micros(second.cast("timestamp")) / 1_000_000)
    keyed = keyed.withColumn("_hour", F.floor(second / 3600))
    placed = keyed.join(_cuts(keyed, group, chunk_rows), [*group, "_hour"], "left")
    return placed.withColumns(
        {
            "_run": F.coalesce("_run", F.lit(0)),
            "_second": F.when(F.col("_dense"), second).otherwise(F.lit(_LOWEST)),
            "_block": F.coalesce(F.when(F.col("_dense"), F.floor(F.col(tie) / chunk_rows)), F.lit(_LOWEST)),
        }
    ).drop("_hour"), group


def carried_rows(placed: DataFrame, group: list[str], columns: list[str], ts: str, tie: str, preceding: int) -> DataFrame:
    """Copies of the ``preceding`` rows before each chunk of a key but its first, placed in that chunk."""
    from_end = Window.partitionBy(*group, *_CELL).orderBy(F.desc(ts), F.desc(tie))
    # Only keys with several chunks have cuts.  Each task keeps its last rows before they are shuffled.
    last = placed.where(F.col("_dense").isNotNull()).withColumn("_from_end", F.row_number().over(from_end))
    last = last.where(F.col("_from_end") <= preceding)
    in_order = Window.partitionBy(*group).orderBy(*_CELL, F.desc("_from_end"))
    borders = last.select(
        *group,
        "_from_end",
        F.lead(F.struct(*_CELL)).over(in_order).alias("_next"),
        F.collect_list(F.struct(*columns)).over(in_order.rowsBetween(1 - preceding, 0)).alias("_rows"),
    )
    return borders.where((F.col("_from_end") == 1) & F.col("_next").isNotNull()).select(*group, "_next.*", F.inline("_rows"))


def over_preceding(
    df: DataFrame,
    keys: list[str],
    ts: str,
    tie: str,
    preceding: int,
    columns: Callable[[WindowSpec], dict[str, Column]],
    chunk_rows: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Add window columns that look at a row and at most ``preceding`` (1 or more) rows before it.

    ``columns`` gets a window per key in ``(ts, tie)`` order and returns the new
    columns by name.  Null keys form a group of their own.
    """
    placed, group = in_chunks(df, keys, ts, tie, chunk_rows)
    carried = carried_rows(placed, group, df.columns, ts, tie, preceding)
    both = placed.drop("_dense").withColumn("_carried", F.lit(False)).unionByName(carried.withColumn("_carried", F.lit(True)))
    found = columns(Window.partitionBy(*group, *_CELL).orderBy(ts, tie))
    framed = both.select(*df.columns, "_carried", *(c.alias(name) for name, c in found.items()))
    return framed.where(~F.col("_carried")).drop("_carried")


def moving_count_avg(
    df: DataFrame,
    key: str = "id",
    ts: str = "ts",
    tie: str = "seq",
    value: str = "temperature",
    preceding: int = 2,
    chunk_rows: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Per row: ``cnt`` of non-null keys and mean ``value`` over it and the ``preceding`` rows before it.

    Rows without a time are left out.
    """

    def columns(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(-preceding, 0)
        return {"cnt": F.count(key).over(frame), "avg_temperature": F.avg(value).over(frame)}

    return over_preceding(df.where(F.col(ts).isNotNull()), [key], ts, tie, preceding, columns, chunk_rows)


def moving_count_avg_sql(view: str, preceding: int = 2) -> str:
    """The same frame through a named SQL window (one partition per key)."""
    return (
        f"SELECT seq, id, ts, count(id) OVER ow AS cnt, avg(temperature) OVER ow AS avg_temperature FROM {view} "
        f"WINDOW ow AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN {preceding} PRECEDING AND CURRENT ROW)"
    )
