"""Sensor readings carried as CSV messages of a topic.

Reading and writing go through Spark's Kafka connector when bootstrap
servers are given.  Without a broker, a folder of records in the Kafka
source's shape (``key, value, topic, partition, offset, timestamp,
timestampType``) stands in for the topic, so the same decoding and
encoding run on files.

Decoding reads ``value`` as UTF-8 and decodes one CSV record with the
declared reading schema (see :mod:`tempest.sources.csv`); the message key
is ignored and null values (deletion markers) give no row.  Encoding writes
one CSV line per row as the value and no key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tempest.schemas import READING_SCHEMA, TOPIC_RECORD_SCHEMA
from tempest.sources.csv import decode_records, encode_record

BAD_UTF8 = "bad_utf8"


def read_topic(
    spark: SparkSession,
    topic: str,
    bootstrap_servers: str | None = None,
    records_path: str | None = None,
    stream: bool = False,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Records of ``topic`` from Kafka, or from a folder of stand-in records."""
    if bootstrap_servers:
        reader = spark.readStream if stream else spark.read
        reader = reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("subscribe", topic)
        if not stream:
            reader = reader.option("startingOffsets", "earliest")
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    if not records_path:
        raise ValueError("give bootstrap_servers for Kafka or records_path for a stand-in folder")
    reader = spark.readStream.schema(TOPIC_RECORD_SCHEMA) if stream else spark.read
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    records = reader.parquet(records_path)
    return records.where(F.col("topic") == topic)


def _text(value: Column) -> Column:
    return value.cast("string")


def decode_all(records: DataFrame) -> DataFrame:
    """All messages with a value: decoded fields and ``value_text``, ``reason`` null where decoding succeeds."""
    messages = records.where(F.col("value").isNotNull()).select(
        "partition", "offset", F.col("timestamp").alias("broker_time"), _text(F.col("value")).alias("_raw")
    )
    texts = messages.select(
        "partition", "offset", "broker_time", "_raw", F.is_valid_utf8("_raw").alias("_utf8"),
        F.make_valid_utf8("_raw").alias("value_text"),
    )
    decoded = decode_records(texts, "_raw", READING_SCHEMA, keep=["partition", "offset", "broker_time", "_utf8", "value_text"])
    reason = F.when(~F.col("_utf8"), F.lit(BAD_UTF8)).otherwise(F.col("reason"))
    return decoded.withColumn("reason", reason).drop("_utf8", "_raw")


def decode_readings(records: DataFrame) -> DataFrame:
    """Typed readings with ``partition, offset, broker_time``.

    A message that does not decode fails the run, naming it.
    """
    decoded = decode_all(records)
    checked = decoded.where(
        F.when(F.col("reason").isNull(), F.lit(True)).otherwise(
            F.raise_error(
                F.concat(
                    F.lit("undecodable message ("),
                    F.col("reason"),
                    F.lit(") at partition "),
                    F.col("partition").cast("string"),
                    F.lit(" offset "),
                    F.col("offset").cast("string"),
                )
            )
        )
    )
    return checked.select("partition", "offset", "broker_time", *[f.name for f in READING_SCHEMA.fields])


def bad_messages(records: DataFrame) -> DataFrame:
    """Messages whose value does not decode: ``partition, offset, value, reason``."""
    decoded = decode_all(records)
    return decoded.where(F.col("reason").isNotNull()).select(
        "partition", "offset", F.col("value_text").alias("value"), "reason"
    )


def encode_messages(df: DataFrame, columns: list[str], keep: list[str] | None = None) -> DataFrame:
    """One message per row: ``key`` null and ``value`` the CSV line of ``columns``."""
    keep = list(keep or [])
    return df.select(*keep, F.lit(None).cast(T.BinaryType()).alias("key"), encode_record(df, columns).alias("value"))


def as_records(messages: DataFrame, topic: str) -> DataFrame:
    """Messages (``key``, string ``value``) in the shape a topic writer takes."""
    return messages.select(F.col("key"), F.col("value").cast("binary").alias("value"), F.lit(topic).alias("topic"))


def write_topic(messages: DataFrame, topic: str, bootstrap_servers: str | None = None, records_path: str | None = None) -> None:
    """Write a batch of messages to Kafka, or append them to a stand-in folder."""
    records = as_records(messages, topic)
    if bootstrap_servers:
        records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
        return
    if not records_path:
        raise ValueError("give bootstrap_servers for Kafka or records_path for a stand-in folder")
    records.write.mode("append").parquet(records_path)
