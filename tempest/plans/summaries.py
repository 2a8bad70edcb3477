"""Comparisons of feeds, and summaries that follow files sent again."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.operators.weighted import HOUR, hourly_weighted_mean
from tempest.plans.lines import ingest_lines
from tempest.plans.tables import reading_lines, readings, resent_lines, sensor_topic
from tempest.session import work_dir
from tempest.sources.readings import well_formed_lines
from tempest.sources.stored import replace_partitions, stored_table
from tempest.sources.topic import decode_all


def reconcile_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """``id, day`` and, per feed, the number of its distinct readings of that sensor and UTC day.

    Feeds hold ``id, timestamp, temperature``; readings with a null are left out.  Equal readings
    of a feed count once; NaN equals NaN and -0.0 equals 0.0.  All feeds are compared in one
    shuffle of their readings.
    """
    reading = ["id", "timestamp", "temperature"]
    flagged = None
    for name, feed in feeds.items():
        whole = feed.where(" and ".join(f"{column} is not null" for column in reading))
        rows = whole.select(*reading, *(F.lit(other == name).alias(other) for other in feeds))
        flagged = rows if flagged is None else flagged.unionByName(rows)
    distinct = flagged.groupBy(*reading).agg(*(F.max(name).alias(name) for name in feeds))
    day = F.to_date(F.timestamp_seconds("timestamp"))
    return distinct.groupBy("id", day.alias("day")).agg(*(F.count_if(name).alias(name) for name in feeds))


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings per sensor and day in the typed feed, the text files and the topic."""
    topic = sensor_topic(spark, data_dir).where(F.col("topic") == "sensor")
    return reconcile_feeds(
        {
            "in_feed": readings(spark, data_dir),
            "in_files": well_formed_lines(reading_lines(spark, data_dir)),
            "in_topic": decode_all(topic).where("reason is null"),
        }
    )


def readings_quarantine_rerun(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load all sensor files, then a later delivery whose files replace their earlier versions; both tables in one."""
    root = root or work_dir(spark, "ingest")
    for lines in (reading_lines(spark, data_dir), resent_lines(spark, data_dir)):
        loaded, quarantined = ingest_lines(lines, f"{root}/readings", f"{root}/quarantine")
    columns = ["target", "file_name", "line_id", "id", "timestamp", "temperature", "value", "reason"]
    both = loaded.withColumn("target", F.lit("readings")).unionByName(quarantined.withColumn("target", F.lit("quarantine")), allowMissingColumns=True)
    return both.select(*columns)


_PARTS = "id STRING, hour BIGINT, cnt BIGINT, total DOUBLE, lowest DOUBLE, highest DOUBLE"


def refresh_hourly_summary(lines: DataFrame, root: str) -> DataFrame:
    """Load lines (``file_name, value``) into an hourly summary per sensor and return the summary.

    Malformed lines are left out.  A file loaded before is replaced whole.  The table
    ``<root>/files`` keeps what each file adds to each sensor and hour; ``<root>/hours``, the
    summary, is written anew only for hours that a loaded file touches in its old or new
    version.  These hours are noted first, so a load that was broken off is made up for
    by the next one.
    """
    spark = lines.sparkSession
    load = uuid4().hex
    hour = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(HOUR))
    number = F.when(~F.isnan("temperature"), F.col("temperature"))
    parsed = well_formed_lines(lines, keep=["file_name"]).groupBy("file_name", "id", hour.alias("hour"))
    parts = parsed.agg(F.count("*").alias("cnt"), F.sum("temperature").alias("total"), F.min(number).alias("lowest"), F.max(number).alias("highest"))
    files = lines.select("file_name").distinct()

    stored = stored_table(spark, f"{root}/files", f"{_PARTS}, file_name STRING")
    old = stored.join(files, "file_name", "left_semi").select("hour")
    touched = old.union(parts.select("hour")).where("hour is not null").distinct()
    parts.persist()  # both writes need them; lines are parsed once
    try:
        touched.select(F.lit(load).alias("load"), "hour").write.mode("append").parquet(f"{root}/started")
        # A row without a count marks a file or hour as written, also where nothing is left of it.
        replace_partitions(parts.unionByName(files, allowMissingColumns=True), f"{root}/files", "file_name")
    finally:
        parts.unpersist()
    done = stored_table(spark, f"{root}/finished", "load STRING")
    open_hours = spark.read.parquet(f"{root}/started").join(done, "load", "left_anti").select("hour").distinct()

    kept = spark.read.schema(f"{_PARTS}, file_name STRING").parquet(f"{root}/files").where("cnt is not null")
    summary = kept.join(open_hours, "hour", "left_semi").groupBy("id", "hour").agg(
        F.sum("cnt").alias("cnt"), F.sum("total").alias("total"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
    )
    replace_partitions(summary.unionByName(open_hours, allowMissingColumns=True), f"{root}/hours", "hour")
    spark.read.parquet(f"{root}/started").select("load").distinct().write.mode("append").parquet(f"{root}/finished")
    return hourly_summary(spark, root)


def hourly_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary kept under ``root``: ``id, hour_start, cnt, avg_temperature, lowest, highest``."""
    rows = spark.read.schema(_PARTS).parquet(f"{root}/hours").where("cnt is not null")
    mean = (F.col("total") / F.col("cnt")).alias("avg_temperature")
    return rows.select("id", F.timestamp_seconds("hour").alias("hour_start"), "cnt", mean, "lowest", "highest")


def hourly_summary_refresh(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Summarise all sensor files by hour, then correct the summary from files sent again."""
    root = root or work_dir(spark, "hourly-summary")
    refresh_hourly_summary(reading_lines(spark, data_dir), root)
    return refresh_hourly_summary(resent_lines(spark, data_dir), root)


HOURLY_TIME_WEIGHTED_AVG_SQL = """
WITH r AS (SELECT id, timestamp AS since, arg_max(temperature, seq) AS t FROM readings
           WHERE id IS NOT NULL AND timestamp IS NOT NULL AND isfinite(temperature) GROUP BY id, timestamp),
n AS (SELECT *, lead(since) OVER (PARTITION BY id ORDER BY since) AS next FROM r),
h AS (SELECT id, t, since, next, unnest(generate_series(since // 3600, (next - 1) // 3600)) * 3600 AS hour FROM n WHERE next IS NOT NULL),
s AS (SELECT id, t, hour, least(next, hour + 3600) - greatest(since, hour) AS seconds FROM h)
SELECT id, make_timestamp(hour * 1000000) AS hour_start, CAST(sum(seconds) AS BIGINT) AS covered_seconds, sum(t * seconds) / sum(seconds) AS avg_temperature
FROM s GROUP BY id, hour
"""


def hourly_time_weighted_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free hourly mean temperature per sensor, each reading weighted by how long it was the latest."""
    return hourly_weighted_mean(readings(spark, data_dir))
