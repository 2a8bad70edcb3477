"""Lasting tables kept current by streams of topic messages.

``load_distinct_readings`` adds to a table of readings by day and never adds one twice,
however far apart its messages arrive.  ``keep_latest`` holds one row per sensor, its
newest reading.  Both run on micro-batches that may be replayed after a failure; a
replay ends in the same table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tempest.sources.stored import stored_table
from tempest.sources.topic import decode_all, decode_readings

READINGS = "day DATE, id STRING, timestamp BIGINT, temperature DOUBLE"
BAD_MESSAGES = "partition INT, offset BIGINT, value STRING, reason STRING"
LATEST = "id STRING, timestamp BIGINT, temperature DOUBLE, partition INT, offset BIGINT, broker_time TIMESTAMP"
_BATCH = "load STRING, batch BIGINT"


def _load_name(spark: SparkSession, checkpoint: str) -> str:
    """A name for all runs that share a checkpoint, kept inside it."""
    path = f"{checkpoint}/load"
    spark.createDataFrame([(uuid.uuid4().hex,)], "load STRING").coalesce(1).write.mode("ignore").parquet(path)
    return spark.read.parquet(path).first()[0]


def readings_by_day(spark: SparkSession, path: str) -> DataFrame:
    """The readings that :func:`load_distinct_readings` has stored: ``day, id, timestamp, temperature``."""
    return stored_table(spark, path, f"{READINGS}, {_BATCH}").select("day", "id", "timestamp", "temperature")


def quarantined_messages(spark: SparkSession, path: str) -> DataFrame:
    """The undecodable messages that it has set aside: ``partition, offset, value, reason``."""
    return stored_table(spark, path, f"{BAD_MESSAGES}, {_BATCH}").drop("load", "batch")


def load_distinct_readings(
    records: DataFrame, readings_path: str, quarantine_path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Load a stream of topic records into a table of distinct readings and one of undecodable messages.

    Readings are one if id, timestamp and temperature are equal as values: NaN equals NaN,
    -0.0 equals 0.0, null equals null.  Each batch is compared with the stored readings of
    its own days only and written to folders of its own, by day.  A replayed batch is
    compared with what was there before it and replaces its first attempt.  One load at a
    time may write to a table.
    """
    spark = records.sparkSession
    load = _load_name(spark, checkpoint)

    def add(new: DataFrame, path: str, ddl: str, batch_id: int, within: Column | None) -> None:
        stored = stored_table(spark, path, f"{ddl}, {_BATCH}").where((F.col("load") != load) | (F.col("batch") < batch_id))
        if within is not None:
            stored = stored.where(within)
        # Grouping takes nulls, NaN and zeros of either sign as equal.
        both = new.withColumn("_new", F.lit(True)).unionByName(stored.select(*new.columns, F.lit(False).alias("_new")))
        fresh = both.groupBy(*new.columns).agg(F.min("_new").alias("_new")).where("_new").drop("_new")
        writer = fresh.write.mode("overwrite")
        if "day" in new.columns:
            writer = writer.partitionBy("day")
        writer.parquet(f"{path}/load={load}/batch={batch_id}")

    def merge(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_all(batch).persist()
        try:
            day = F.to_date(F.timestamp_seconds("timestamp"))
            good = decoded.where("reason is null").select(day.alias("day"), "id", "timestamp", "temperature")
            days = [r.day for r in good.select("day").distinct().collect()]
            own_days = F.col("day").isin([d for d in days if d]) | (F.col("day").isNull() if None in days else F.lit(False))
            add(good, readings_path, READINGS, batch_id, own_days)
            bad = decoded.where("reason is not null").select("partition", "offset", F.col("value_text").alias("value"), "reason")
            add(bad, quarantine_path, BAD_MESSAGES, batch_id, None)
        finally:
            decoded.unpersist()

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _versions(spark: SparkSession, path: str) -> int:
    """How many versions of the table at ``path`` are complete."""
    return stored_table(spark, f"{path}/versions", "version BIGINT").agg(F.coalesce(F.max("version"), F.lit(0))).first()[0]


def latest_readings(spark: SparkSession, path: str) -> DataFrame:
    """The table that :func:`keep_latest` keeps: ``id, timestamp, temperature, partition, offset``."""
    return stored_table(spark, f"{path}/slot={_versions(spark, path) % 2}", LATEST).drop("broker_time")


def keep_latest(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each sensor's reading with the largest timestamp; an older one never replaces it.

    Of equal timestamps the latest message wins, by broker time, partition and offset.  Null
    ids are one sensor; readings without a timestamp are left out; an undecodable message
    fails the run.  The table has two slots: a batch writes its result to the one not in use
    and then declares it current, so readers always find a whole table.
    """
    spark = records.sparkSession
    newest = F.max_by(F.struct("timestamp", "temperature", "partition", "offset", "broker_time"), F.struct("timestamp", "broker_time", "partition", "offset"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        version = _versions(spark, path)
        new = decode_readings(batch).where(F.col("timestamp").isNotNull())
        current = stored_table(spark, f"{path}/slot={version % 2}", LATEST)
        merged = current.unionByName(new).groupBy("id").agg(newest.alias("r")).select("id", "r.*")
        merged.write.mode("overwrite").parquet(f"{path}/slot={(version + 1) % 2}")
        spark.createDataFrame([(version + 1,)], "version BIGINT").coalesce(1).write.mode("append").parquet(f"{path}/versions")

    writer = records.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
