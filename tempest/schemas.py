"""Schemas shared by sources, operators and sinks."""

from pyspark.sql import types as T

# A sensor reading: the one domain record.
READING_DDL = "id STRING, timestamp BIGINT, temperature DOUBLE"
READING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("temperature", T.DoubleType()),
    ]
)

# A typed reading together with its arrival order.
SEQ_READING_SCHEMA = T.StructType([T.StructField("seq", T.LongType())] + READING_SCHEMA.fields)

# One line of a text file.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# A record as a topic reader sees it (the shape of Spark's Kafka source).
TOPIC_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# Rank rows of top-n results.
TOP_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("temperature", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)

# The lowest finite double; empty top-n ranks are padded with it.
LOWEST_DOUBLE = -1.7976931348623157e308
