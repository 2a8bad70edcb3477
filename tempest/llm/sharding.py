"""Contiguous shards of equal bytes.

Rows are put in order over range partitions.  The totals of the partitions
give every partition the bytes and rows before it, and a running sum inside
each gives every row its place in the whole; cutting the byte line at equal
targets gives the shards.  Only one row per partition and per shard goes
beyond a partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tempest.llm.checkpoints import share_checkpoints


def contiguous_shards(rows: DataFrame, shards: int, size: str, order: list[str]) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the row's place in it, from 0.

    A shard holds the rows whose middle byte lies in its part of the line, so it
    differs from its target by less than the largest row.  Ties in ``order`` are
    broken by the other columns; rows that are equal throughout are
    interchangeable.  Null sizes count as 0, nulls in ``order`` come first.  Where
    all sizes are 0, all rows go to shard 0.  Columns named ``shard`` or ``slot`` are
    replaced, any other name may occur; an empty table gives an empty one.  Pass narrow rows (keys and sizes) and join wide ones to the result:
    the ordered rows are written once to the session's checkpoint folder, which
    fixes the partitions even if an executor is lost.
    """
    if shards < 1:
        raise ValueError(f"{shards} shards: at least one is needed")
    rows = rows.drop("shard", "slot")
    keys = [*order, *(c for c, kind in rows.dtypes if c not in order and not kind.startswith(("map", "variant")))]
    spark = rows.sparkSession
    share_checkpoints(spark)
    # The table's own columns stay in one, apart from the helper columns.
    own = lambda column: F.col(f"_own.`{column}`")
    ordered = rows.select(F.struct("*").alias("_own")).repartitionByRange(*map(own, keys)).sortWithinPartitions(*map(own, keys))
    bytes_of = F.coalesce(own(size), F.lit(0)).cast("long")
    fixed = ordered.select("_own", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at")).checkpoint()

    totals = fixed.groupBy("_part").agg(F.sum(bytes_of).alias("_bytes"), F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "_part",
        "_first",
        F.coalesce(F.sum("_bytes").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_rows_before"),
        F.sum("_bytes").over(Window.partitionBy()).alias("_total"),
    )
    inside = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_bytes_before") + F.sum(bytes_of).over(inside) - bytes_of / 2
    share = F.floor(middle * shards / F.greatest("_total", F.lit(1))).cast("int")
    placed = (
        fixed.join(starts, "_part")
        .withColumn("shard", F.least(share, F.lit(shards - 1)))
        .withColumn("_row", F.col("_rows_before") + F.col("_at") - F.col("_first"))
    )
    firsts = placed.groupBy(F.col("shard").alias("_shard")).agg(F.min("_row").alias("_shard_first"))
    return placed.join(F.broadcast(firsts), F.col("shard") == F.col("_shard")).select(
        "_own.*", "shard", (F.col("_row") - F.col("_shard_first")).alias("slot")
    )
