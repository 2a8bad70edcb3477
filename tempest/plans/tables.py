"""Loading the raw tables a data folder holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings: ``seq, id, timestamp, temperature``."""
    return load(spark, data_dir, "readings")


def reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines: ``line_id, file_name, value``."""
    return load(spark, data_dir, "reading_lines")


def sensor_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the topic ``sensor`` as a topic reader sees them."""
    return load(spark, data_dir, "sensor_topic")


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of text files without damage, for jobs that stop at a bad line."""
    return load(spark, data_dir, "clean_lines")


def resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of a later delivery, in which some files come again."""
    return load(spark, data_dir, "resent_lines")
