"""Streaming jobs: sources, sinks with checkpoints, and the topic pipelines.

Every job keeps its progress in a checkpoint folder, so stopping it and
starting it again with the same folder resumes where it stopped.  File
sinks commit each micro-batch atomically through Spark's sink log, which
makes a restart write nothing twice.  Updating results (an aggregate
without windows) cannot go to an append-only sink: Spark refuses them, and
:func:`tempest.sources.sinks.insert_into` raises.  They are written with
:func:`write_updates`, which keeps each batch's changed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tempest.functions.time import with_event_time
from tempest.operators import windows
from tempest.schemas import READING_SCHEMA, SEQ_READING_SCHEMA
from tempest.sources import csv as csvsrc
from tempest.sources.sinks import Sink, csv_sink, insert_into, topic_sink
from tempest.sources.topic import decode_readings, read_topic
from tempest.streaming.changelog import count_log_stream

AVAILABLE_NOW = {"availableNow": True}


def read_readings_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Typed readings (``seq, id, timestamp, temperature``) from Parquet files as a stream."""
    reader = spark.readStream.schema(SEQ_READING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def write_files(
    df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", trigger: dict | None = None, mode: str = "append"
) -> StreamingQuery:
    """Append a stream to a file sink; Spark's sink log makes each batch exactly-once."""
    writer = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode(mode)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def write_updates(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep an updating result: each batch's changed rows, tagged with the batch id.

    Every batch overwrites only its own folder, so a batch replayed after a
    failure replaces its earlier attempt.
    """

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{path}/batch_id={batch_id:012d}"
        )

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(keep)
    return writer.trigger(**(trigger or AVAILABLE_NOW)).start()


def latest_updates(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current value per key of an updating result kept by :func:`write_updates`."""
    kept = spark.read.option("basePath", path).parquet(path)
    last = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    rows = kept.withColumn("_r", F.row_number().over(last)).where("_r = 1")
    return rows.drop("_r", "batch_id")


def count_windows(
    readings: DataFrame, out: str, checkpoint: str, size: str = "10 seconds", slide: str | None = None, delay: str = "1 second",
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Count readings per id and closed window, and all readings per hour, late or not.

    Starts two queries over the same stream: one appends each window to ``out`` when it closes,
    the other keeps the number of rows that arrived.  :func:`closed_windows` and
    :func:`window_losses` read the results.
    """
    timed = with_event_time(readings.where(F.col("timestamp").isNotNull()), "timestamp", "ts", delay)
    closed = windows.window_count(timed, size, slide, rows="n")
    # Arrivals need no watermark; a row counts once for each window that it belongs to.
    arrived = readings.where(F.col("timestamp").isNotNull()).select(F.timestamp_seconds("timestamp").alias("ts"))
    placed = arrived.select(F.window("ts", size, slide) if slide else F.window("ts", size))
    received = placed.groupBy(F.date_trunc("hour", "window.start").alias("hour_start")).agg(F.count("*").alias("received"))
    return [
        write_files(closed, f"{out}/windows", f"{checkpoint}/windows", trigger=trigger),
        write_updates(received, f"{out}/received", f"{checkpoint}/received", trigger),
    ]


def closed_windows(spark: SparkSession, out: str) -> DataFrame:
    """``id, cnt, window_end`` of every window that :func:`count_windows` has closed."""
    return spark.read.parquet(f"{out}/windows").select("id", "cnt", "window_end")


def window_losses(spark: SparkSession, out: str, size: str = "10 seconds") -> DataFrame:
    """Per hour of event time: rows ``received``, ``counted`` in closed windows, and ``dropped`` as late.

    Both counts come from what was written, so they hold over any number of restarts.  Rows
    of windows that are still open count as dropped until those close.
    """
    start = F.date_trunc("hour", F.col("window_end") - F.expr(f"INTERVAL {size}"))
    counted = spark.read.parquet(f"{out}/windows").groupBy(start.alias("hour_start")).agg(F.sum("n").alias("counted"))
    joined = latest_updates(spark, f"{out}/received", ["hour_start"]).join(counted, "hour_start", "left")
    counted = F.coalesce("counted", F.lit(0))
    return joined.select("hour_start", "received", counted.alias("counted"), (F.col("received") - counted).alias("dropped"))


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with an ``availableNow`` trigger to finish."""
    query.awaitTermination()
    return query


# --- topic pipelines ---------------------------------------------------------


def topic_stream(
    spark: SparkSession, topic: str = "sensor", bootstrap_servers: str | None = None, records_path: str | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Messages of a topic as a stream.

    ``batch_limit`` bounds what one micro-batch takes: messages from Kafka (1,000,000 if not
    given), files from a folder of records (1 if not given).
    """
    if bootstrap_servers:
        options = {"maxOffsetsPerTrigger": str(batch_limit or 1_000_000), "startingOffsets": "earliest"}
    else:
        options = {"maxFilesPerTrigger": str(batch_limit or 1)}
    return read_topic(spark, topic, bootstrap_servers, records_path, stream=True, options=options)


def decoded_topic_stream(
    spark: SparkSession, topic: str = "sensor", bootstrap_servers: str | None = None, records_path: str | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Readings decoded from topic messages as a stream (see :func:`decode_readings`)."""
    return decode_readings(topic_stream(spark, topic, bootstrap_servers, records_path, batch_limit))


def tumble_counts(decoded: DataFrame, size: str = "10 seconds", delay: str = "1 second") -> DataFrame:
    """Per id and tumbling window, the count of readings; emitted when the window closes."""
    timed = with_event_time(decoded.where(F.col("timestamp").isNotNull()), "timestamp", "ts", delay)
    return windows.window_count(timed, size)


TUMBLE_SINK = "id STRING, cnt BIGINT, window_end TIMESTAMP"


def topic_tumble_count_to_csv(decoded: DataFrame, out_folder: str, checkpoint: str) -> StreamingQuery:
    """Closed 10 s windows of per-id counts, appended as headerless CSV."""
    return insert_into(tumble_counts(decoded), csv_sink("tumble_counts", TUMBLE_SINK, out_folder), checkpoint)


def topic_archive_to_csv(decoded: DataFrame, out_folder: str, checkpoint: str) -> StreamingQuery:
    """Every decoded reading appended as a headerless CSV line."""
    readings = decoded.select(*[f.name for f in READING_SCHEMA.fields])
    return insert_into(readings, csv_sink("archive", READING_SCHEMA, out_folder), checkpoint)


LOG_SINK = "is_add BOOLEAN, step BIGINT, id STRING, cnt BIGINT"


def topic_retract_count_log(decoded: DataFrame, out_folder: str, checkpoint: str) -> StreamingQuery:
    """The count change log per id, as CSV."""
    return insert_into(count_log_stream(decoded, "id"), csv_sink("count_log", LOG_SINK, out_folder), checkpoint)


def topic_filter_to_topic(decoded: DataFrame, sink: Sink, checkpoint: str) -> StreamingQuery:
    """Keep ``sensor_1`` and write ``(id, temp)`` CSV messages to the sink's topic."""
    kept = decoded.where(F.col("id") == "sensor_1").select("id", "temperature")
    return insert_into(kept, sink, checkpoint)


def filter_sensor_sink(records_path: str | None = None, bootstrap_servers: str | None = None) -> Sink:
    """The topic ``filter_sensor`` declared as ``(id STRING, temp DOUBLE)``."""
    return topic_sink("filter_sensor", "id STRING, temp DOUBLE", "filter_sensor", bootstrap_servers, records_path)


def count_per_id(decoded: DataFrame) -> DataFrame:
    """The updating count per id (null id counts 0)."""
    return decoded.groupBy("id").agg(F.count("id").alias("cnt"))


def lines_window_counts(spark: SparkSession, folder: str, slide: str | None = None, sql: bool = False) -> DataFrame:
    """Per-id counts in 10 s windows over sensor files read as a stream.

    Lines are parsed strictly (a malformed line fails the query), stamped
    with event time and a 1 s watermark, and grouped into tumbling windows,
    or hopping ones when ``slide`` is given.  With ``sql`` the grouping runs
    as a SQL statement over a named view of the stream.
    """
    from tempest.sources.readings import parse_lines
    from tempest.sources.text import read_lines_stream

    stream = read_lines_stream(spark, folder)
    readings = parse_lines(stream, keep=[], where=F.concat_ws(": ", "file_name", "value"))
    timed = with_event_time(readings.where(F.col("timestamp").isNotNull()), "timestamp", "ts", "1 second")
    if sql:
        timed.createOrReplaceTempView("sensor_stream")
        return spark.sql(windows.hop_count_sql("sensor_stream", 10, 4))
    return windows.window_count(timed, "10 seconds", slide)


NUMBERED_LINES_DDL = "line_id BIGINT, file_name STRING, line_no BIGINT, value STRING, batch_id BIGINT"


def lines_moving_count_avg(spark: SparkSession, numbered_table: str) -> DataFrame:
    """Per parsed line, count and mean over it and up to two earlier lines of its id.

    Reads the table written by :func:`tempest.sources.text.number_lines_stream`
    as a stream, parses strictly, stamps event time with a 1 s watermark and
    emits each line once, final, in ``(ts, line_id)`` order per id.
    """
    from tempest.sources.readings import parse_lines
    from tempest.streaming.over_rows import FRAME_DELAY, moving_count_avg_stream

    lines = spark.readStream.schema(NUMBERED_LINES_DDL).option("maxFilesPerTrigger", "1").parquet(numbered_table)
    readings = parse_lines(lines, keep=["line_id"], where=F.concat_ws(": ", "file_name", "value"))
    timed = with_event_time(readings.where(F.col("timestamp").isNotNull()), "timestamp", "ts", FRAME_DELAY)
    frame = moving_count_avg_stream(timed, "id", "ts", "line_id", "temperature", 2)
    return frame.select("line_id", "id", "ts", "cnt", "avg_temperature")


def read_csv_output(spark: SparkSession, folder: str, ddl: str | T.StructType) -> DataFrame:
    """Rows a streaming CSV sink has committed, read back with their schema."""
    schema = T._parse_datatype_string(ddl) if isinstance(ddl, str) else ddl
    return csvsrc.read_csv_folder(spark, folder, schema)
