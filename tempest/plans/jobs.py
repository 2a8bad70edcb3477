"""Command-line jobs over input and output locations.

    python -m tempest.plans.jobs NAME --input IN --output OUT [--checkpoint CK]
                                      [--bootstrap-servers HOSTS] [--continuous SECONDS]
                                      [--batch-limit N]
    python -m tempest.plans.jobs --list

Batch jobs read a folder of sensor text files (or of topic records) and
write their result to ``--output`` (Parquet, or headerless CSV where the job
declares a CSV sink).  Streaming jobs keep progress in ``--checkpoint`` and
process what is available, or run continuously with ``--continuous``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tempest.plans import lines
from tempest.plans.summaries import refresh_hourly_summary
from tempest.session import configure
from tempest.sources.sinks import csv_sink, insert_into
from tempest.sources.text import number_lines_stream, read_lines
from tempest.sources.topic import decode_readings
from tempest.streaming import jobs as stream_jobs
from tempest.streaming import tables
from tempest.streaming.alerts import jump_alerts


def _parquet(df: DataFrame, out: str) -> None:
    df.write.mode("error").parquet(out)


BATCH: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "lines_sql_filter_sensor1": lines.lines_sql_filter_sensor1,
    "csv_table_filter_sensor1": lines.csv_table_filter_sensor1,
    "csv_table_count_retract": lines.csv_table_count_retract,
    "lines_id_hash": lines.lines_id_hash,
    "lines_id_split": lines.lines_id_split,
    "lines_running_avg_retract": lines.lines_running_avg_retract,
    "lines_running_top2_retract": lines.lines_running_top2_retract,
}


def _lines_filter_to_csv(spark: SparkSession, args) -> None:
    lines.lines_filter_to_csv_folder(spark, args.input, args.output)


def _lines_to_topic(spark: SparkSession, args) -> None:
    lines.lines_to_topic_loader(spark, args.input, args.output, args.bootstrap_servers)


def _trigger(args) -> dict:
    return {"processingTime": f"{args.continuous} seconds"} if args.continuous else {"availableNow": True}


def _wait(*queries) -> None:
    for query in queries:
        query.awaitTermination()


def _topic(spark: SparkSession, args) -> DataFrame:
    return stream_jobs.topic_stream(spark, "sensor", args.bootstrap_servers, args.input, args.batch_limit)


def _lines_windows(slide: str | None, sql: bool):
    def run(spark: SparkSession, args) -> None:
        counts = stream_jobs.lines_window_counts(spark, args.input, slide, sql)
        sink = csv_sink("window_counts", stream_jobs.TUMBLE_SINK, args.output)
        _wait(insert_into(counts, sink, args.checkpoint, _trigger(args)))

    return run


def _lines_moving(spark: SparkSession, args) -> None:
    numbered = f"{args.checkpoint}/numbered-lines"
    numbering = number_lines_stream(spark, args.input, numbered, f"{args.checkpoint}/numbering", _trigger(args))
    if not args.continuous:
        _wait(numbering)
    frame = stream_jobs.lines_moving_count_avg(spark, numbered)
    _wait(stream_jobs.write_files(frame, args.output, f"{args.checkpoint}/frames", trigger=_trigger(args)), numbering)


def _topic_filter(spark: SparkSession, args) -> None:
    decoded = decode_readings(_topic(spark, args))
    sink = stream_jobs.filter_sensor_sink(records_path=args.output, bootstrap_servers=args.bootstrap_servers)
    _wait(insert_into(decoded.where("id = 'sensor_1'").select("id", "temperature"), sink, args.checkpoint, _trigger(args)))


def _topic_count(spark: SparkSession, args) -> None:
    decoded = decode_readings(_topic(spark, args))
    _wait(stream_jobs.write_updates(stream_jobs.count_per_id(decoded), args.output, args.checkpoint, _trigger(args)))


def _topic_readings(spark: SparkSession, args) -> None:
    paths = f"{args.output}/readings", f"{args.output}/quarantine"
    _wait(tables.load_distinct_readings(_topic(spark, args), *paths, args.checkpoint, _trigger(args)))


def _topic_latest(spark: SparkSession, args) -> None:
    _wait(tables.keep_latest(_topic(spark, args), args.output, args.checkpoint, _trigger(args)))


def _topic_jumps(spark: SparkSession, args) -> None:
    alerts = jump_alerts(decode_readings(_topic(spark, args)))
    _wait(stream_jobs.write_files(alerts, args.output, args.checkpoint, trigger=_trigger(args)))


def _window_losses(spark: SparkSession, args) -> None:
    readings = stream_jobs.read_readings_stream(spark, args.input, args.batch_limit or 1)
    _wait(*stream_jobs.count_windows(readings, args.output, args.checkpoint, trigger=_trigger(args)))
    stream_jobs.window_losses(spark, args.output).write.parquet(f"{args.output}/losses/{uuid4().hex}")


def _hourly_summary(spark: SparkSession, args) -> None:
    refresh_hourly_summary(read_lines(spark, args.input), args.output)


WRITERS = {
    "topic_readings_table": _topic_readings,
    "topic_latest_per_sensor": _topic_latest,
    "topic_jump_alerts": _topic_jumps,
    "window_loss_report": _window_losses,
    "hourly_summary_refresh": _hourly_summary,
    "lines_filter_to_csv_folder": _lines_filter_to_csv,
    "lines_to_topic_loader": _lines_to_topic,
    "lines_tumble_count": _lines_windows(None, sql=False),
    "lines_hop_count": _lines_windows("4 seconds", sql=True),
    "lines_moving_count_avg": _lines_moving,
    "topic_filter_to_topic": _topic_filter,
    "topic_count_per_id": _topic_count,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tempest.plans.jobs", description=__doc__.splitlines()[0])
    parser.add_argument("name", nargs="?", help="job to run")
    parser.add_argument("--input")
    parser.add_argument("--output")
    parser.add_argument("--checkpoint")
    parser.add_argument("--bootstrap-servers")
    parser.add_argument("--continuous", type=int, default=0, help="trigger interval in seconds; 0 processes what is available")
    parser.add_argument("--batch-limit", type=int, help="messages from Kafka, or files, that one micro-batch takes at most")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list or not args.name:
        print("\n".join(sorted([*BATCH, *WRITERS])))
        return 0
    if not args.input or not args.output:
        parser.error("--input and --output are required")
    spark = configure(SparkSession.builder.appName(f"tempest-{args.name}").getOrCreate())
    if args.name in BATCH:
        _parquet(BATCH[args.name](spark, args.input), args.output)
    elif args.name in WRITERS:
        if args.name not in ("lines_filter_to_csv_folder", "lines_to_topic_loader", "hourly_summary_refresh") and not args.checkpoint:
            parser.error("streaming jobs need --checkpoint")
        WRITERS[args.name](spark, args)
    else:
        parser.error(f"unknown job {args.name}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
