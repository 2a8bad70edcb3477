"""Means over time, each reading weighted by how long it was the latest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def hourly_weighted_mean(df: DataFrame, key: str = "id", ts: str = "timestamp", value: str = "temperature", order: str = "seq") -> DataFrame:
    """``key, hour_start, covered_seconds, avg_<value>`` of every hour in which some value held.

    A value holds from its time to the key's next time; the last one holds for no time.  Of
    equal times the row with the largest ``order`` counts.  Rows with a null key or time or
    without a finite value are left out.

    Rows are chained within each key and hour, so no task holds more than an hour's distinct
    seconds of a key.  One row per key and hour then carries the last value over the border,
    through all hours without a reading.
    """
    finite = F.col(value).isNotNull() & ~F.isnan(value) & (F.abs(value) < float("inf"))
    usable = df.where(F.col(key).isNotNull() & F.col(ts).isNotNull() & finite)
    hour = F.col("at") - F.pmod(F.col("at"), F.lit(HOUR))
    chosen = usable.groupBy(key, F.col(ts).alias("at")).agg(F.max_by(value, order).alias("v")).withColumn("hour", hour)
    held = F.lead("at").over(Window.partitionBy(key, "hour").orderBy("at")) - F.col("at")
    inside = chosen.withColumn("seconds", held).groupBy(key, "hour").agg(
        F.sum("seconds").alias("seconds"), F.sum(F.col("v") * F.col("seconds")).alias("total"),
        F.min("at").alias("first"), F.max("at").alias("last"), F.max_by("v", "at").alias("v"),
    )
    # The last value of an hour holds until the first reading of the key's next hour with one.
    carried = inside.withColumn("until", F.lead("first").over(Window.partitionBy(key).orderBy("hour"))).where("until is not null")
    hours = carried.select(key, "v", "last", "until", F.explode(F.sequence("hour", F.col("until") - 1, F.lit(HOUR))).alias("hour"))
    seconds = F.least("until", F.col("hour") + HOUR) - F.greatest("last", "hour")
    across = hours.select(key, "hour", seconds.alias("seconds"), (F.col("v") * seconds).alias("total"))
    summed = inside.select(key, "hour", "seconds", "total").unionByName(across).groupBy(key, "hour").agg(
        F.sum("seconds").alias("covered_seconds"), F.sum("total").alias("total")
    )
    return summed.where("covered_seconds > 0").select(
        key, F.timestamp_seconds("hour").alias("hour_start"), "covered_seconds", (F.col("total") / F.col("covered_seconds")).alias(f"avg_{value}")
    )
