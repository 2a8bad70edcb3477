"""Batch queries over topic records and CSV sinks.

Topic records here are the table a topic reader returns (the shape of
Spark's Kafka source).  Sinks are CSV folders or topics declared with a
schema; results are returned as read back from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.session import work_dir
from tempest.sources import csv as csvsrc
from tempest.sources.sinks import csv_sink, insert_into
from tempest.sources.topic import bad_messages, decode_readings, encode_messages
from tempest.plans.tables import readings, sensor_topic


def _topic_records(spark: SparkSession, data_dir: str, topic: str = "sensor") -> DataFrame:
    return sensor_topic(spark, data_dir).where(F.col("topic") == topic)


def topic_decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings decoded from topic ``sensor`` with partition, offset and broker time."""
    return decode_readings(_topic_records(spark, data_dir))


def topic_bad_messages_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages of topic ``sensor`` whose value does not decode, with the reason."""
    return bad_messages(_topic_records(spark, data_dir))


def topic_csv_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyless CSV message ``(id, temperature)`` per reading, tied by ``seq``."""
    r = readings(spark, data_dir)
    return encode_messages(r, ["id", "temperature"], keep=["seq"])


def csv_folder_sink_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write ``(id, temperature)`` of all readings as CSV part files; read them back."""
    folder = folder or work_dir(spark, "csv-roundtrip") + "/out"
    pairs = readings(spark, data_dir).select("id", "temperature")
    csvsrc.write_csv_folder(pairs, folder)
    return csvsrc.read_csv_folder(spark, folder, pairs.schema)


SENSOR_SINK_DDL = "sensor STRING, temp DOUBLE"


def insert_into_checked(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """``select id, temperature from readings`` inserted by position into ``(sensor, temp)``."""
    folder = folder or work_dir(spark, "sensor-sink") + "/out"
    readings(spark, data_dir).createOrReplaceTempView("readings")
    sink = csv_sink("sensor_sink", SENSOR_SINK_DDL, folder)
    insert_into(spark.sql("SELECT id, temperature FROM readings"), sink)
    return csvsrc.read_csv_folder(spark, folder, sink.schema)


def ingest_lines_quarantine(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load ``reading_lines`` into typed readings, malformed lines into quarantine."""
    from tempest.plans.lines import ingest_lines
    from tempest.plans.tables import reading_lines

    root = root or work_dir(spark, "ingest")
    loaded, _ = ingest_lines(reading_lines(spark, data_dir), f"{root}/readings", f"{root}/quarantine")
    return loaded

