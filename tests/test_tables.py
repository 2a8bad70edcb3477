"""Tables kept by streams and reloads, against the same results computed at once.

Readings, messages and lines that are written out here are made up for the tests.
"""

import math
import os
import tempfile
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tempest.plans import summaries
from tempest.plans.lines import ingest_lines
from tempest.schemas import SEQ_READING_SCHEMA, TOPIC_RECORD_SCHEMA
from tempest.sources.topic import bad_messages, decode_readings
from tempest.streaming import jobs, tables
from tempest.streaming.alerts import jump_alerts
from tests.compare import assert_same


@pytest.fixture
def folder(scratch_dir):
    return tempfile.mkdtemp(dir=scratch_dir.replace("file:", ""))


def feed(spark, rows, schema, into):
    """Add one file, later than all before it, to a stream's input folder."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(into)
    files = sorted((f for f in os.listdir(into) if f.startswith("part-")), key=lambda f: os.path.getmtime(f"{into}/{f}"))
    for age, name in enumerate(files):
        os.utime(f"{into}/{name}", (1_600_000_000 + age,) * 2)


def wait(queries):
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()


def test_every_late_row_is_counted_over_restarts(spark, folder):
    # Each list is a batch; the job is started anew for every second one.
    times = [[3601, 3612], [3603, 3604, 3605, 3611], [3640], [3602, 3603, 3631, 7201], [3650, 7202], [99999]]
    for start in range(0, 6, 2):
        for batch in times[start : start + 2]:
            feed(spark, [(k, None if k == 3 else "a", t, 1.0) for k, t in enumerate(batch)] + [(9, "b", None, 1.0)], SEQ_READING_SCHEMA, f"{folder}/in")
        wait(jobs.count_windows(jobs.read_readings_stream(spark, f"{folder}/in"), f"{folder}/out", f"{folder}/ck"))
    got = {r.hour_start.replace(tzinfo=timezone.utc).timestamp(): tuple(r)[1:] for r in jobs.window_losses(spark, f"{folder}/out").collect()}
    # 3602 and 3603 come in one batch after their window has closed, 3650 after its own.  The last window is still open.
    assert got == {3600.0: (11, 8, 3), 7200.0: (2, 2, 0), 97200.0: (1, 0, 1)}
    windows = jobs.closed_windows(spark, f"{folder}/out")
    assert windows.groupBy("id", "window_end").count().where("count > 1").count() == 0


MESSAGES = [
    "a,1741000000,20.5", "a,1741000000,20.50", "b,1741000001,", "b,1741000001,", "a,1741100000,NaN", "a,1741100000,NaN",
    "a,1741100001,-0.0", "a,1741100001,0", ",1741100002,1", '"",1741100002,1', "a,,7", "a,,7", "broken", "a,x,1", None,
    "a,1741000500,35", "a,1741000400,99", "a,1741000500,5", "c,1741000600,1", "c,1741000600,11", "c,1741000601,21.5", "c,1741000500,90", "c,1741000602,-999.9",
]


def records(values):
    start = datetime(2025, 3, 3, tzinfo=timezone.utc)
    encoded = [None if v is None else v.encode() for v in values]
    return [(None, v, "sensor", k % 2, k, start + timedelta(seconds=k), 0) for k, v in enumerate(encoded)]


def in_batches(spark, rows, size, into, start):
    """Run a stream over batches of ``size`` messages, restarted before each."""
    for at in range(0, len(rows), size):
        feed(spark, rows[at : at + size], TOPIC_RECORD_SCHEMA, into)
        wait(start(jobs.topic_stream(spark, records_path=into)))


def as_values(rows):
    return sorted(repr(tuple(0.0 if v == 0 else v for v in r)) for r in rows)


@pytest.mark.parametrize("size", [5, 23])
def test_readings_are_loaded_once_however_often_they_come(spark, folder, size):
    rows = records(MESSAGES)
    for run in ("first", "again"):
        load = lambda messages: tables.load_distinct_readings(messages, f"{folder}/readings", f"{folder}/bad", f"{folder}/{run}")
        in_batches(spark, rows if run == "first" else rows[::-1], size, f"{folder}/in-{run}", load)
    table = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    good = decode_readings(table.where("value is null or not cast(value as string) in ('broken', 'a,x,1')"))
    want = good.select(F.to_date(F.timestamp_seconds("timestamp")), "id", "timestamp", "temperature").distinct()
    assert as_values(tables.readings_by_day(spark, f"{folder}/readings").collect()) == as_values(want.collect())
    assert as_values(tables.quarantined_messages(spark, f"{folder}/bad").collect()) == as_values(bad_messages(table).collect())


@pytest.mark.parametrize("size", [3, 30])
def test_the_newest_reading_stays(spark, folder, size):
    rows = records([m for m in MESSAGES if m not in ("broken", "a,x,1")])
    in_batches(spark, rows, size, f"{folder}/in", lambda messages: tables.keep_latest(messages, f"{folder}/latest", f"{folder}/ck"))
    got = {r.id: (r.timestamp, r.temperature, r.offset) for r in tables.latest_readings(spark, f"{folder}/latest").collect()}
    assert got == {"a": (1741100001, 0.0, 7), "b": (1741000001, None, 3), None: (1741100002, 1.0, 8), "": (1741100002, 1.0, 9), "c": (1741000602, -999.9, 20)}


@pytest.mark.parametrize("size", [1, 4, 30])
def test_jumps_do_not_depend_on_batches(spark, folder, size):
    rows = records(["c,10,1", "c,10,11", "c,11,21.5", "c,5,90", "c,12,NaN", "c,12,", ",12,500", "c,,7", "d,1,0", "c,13,-999.9", "d,2,10.0000000001", "d,2,25"])
    start = lambda messages: jobs.write_files(jump_alerts(decode_readings(messages)), f"{folder}/out", f"{folder}/ck")
    in_batches(spark, rows, size, f"{folder}/in", start)
    got = sorted((r.offset, r.id, r.timestamp, r.temperature, r.previous_temperature) for r in spark.read.parquet(f"{folder}/out").collect())
    assert got == [(2, "c", 11, 21.5, 11.0), (9, "c", 13, -999.9, 21.5), (11, "d", 2, 25.0, 10.0000000001)]


def test_feeds_are_compared_by_value(spark):
    ddl = "id STRING, timestamp BIGINT, temperature DOUBLE"
    a = spark.createDataFrame([("x", 0, 0.0), ("x", 0, -0.0), ("x", 1, math.nan), ("x", 1, math.nan), ("x", 86400, 1.0), ("x", None, 1.0), (None, 1, 1.0)], ddl)
    b = spark.createDataFrame([("x", 0, -0.0), ("X", 0, 1.0), ("x", 2, None)], ddl)
    got = sorted((r.id, r.day.day, r.a, r.b) for r in summaries.reconcile_feeds({"a": a, "b": b}).collect())
    assert got == [("X", 1, 0, 1), ("x", 1, 2, 1), ("x", 2, 1, 0)]


def test_summary_follows_files_sent_again(spark, folder):
    ddl = "file_name STRING, value STRING"
    first = [("1", "a,3600,1"), ("1", "a,3601,3"), ("1", "bad"), ("2", "a,3602,NaN"), ("2", "b,7200,5"), ("3", "c,100,1"), ("4", "d,14400,1")]
    second = [("1", "a,3600,7"), ("2", "bad"), ("3", "c,10000,2"), ("5", ",3600,-Infinity")]
    summaries.refresh_hourly_summary(spark.createDataFrame(first, ddl), folder)
    untouched = {f: os.path.getmtime(f"{folder}/hours/hour=14400/{f}") for f in os.listdir(f"{folder}/hours/hour=14400")}
    for _ in range(2):
        got = summaries.refresh_hourly_summary(spark.createDataFrame(second, ddl), folder)
        rows = sorted((r.id, r.hour_start.hour, r.cnt, r.avg_temperature, r.lowest, r.highest) for r in got.collect())
        assert rows == [("", 1, 1, -math.inf, -math.inf, -math.inf), ("a", 1, 1, 7.0, 7.0, 7.0), ("c", 2, 1, 2.0, 2.0, 2.0), ("d", 4, 1, 1.0, 1.0, 1.0)]
    assert untouched == {f: os.path.getmtime(f"{folder}/hours/hour=14400/{f}") for f in os.listdir(f"{folder}/hours/hour=14400")}


def test_weighted_means_equal_sql(spark, sf001, odd):
    for data_dir in (sf001, odd):
        assert_same(summaries.hourly_time_weighted_avg(spark, data_dir), summaries.HOURLY_TIME_WEIGHTED_AVG_SQL, data_dir)


def _files_by_partition(path):
    return {p.name: len(list(p.glob("part-*.parquet"))) for p in Path(path).glob("*=*")}


def _lines_of_two_files(spark):
    rows = [(i, f"f{i % 2}.txt", f"sensor_{i % 7},{i * 600},{i}.5") for i in range(400)]
    return spark.createDataFrame(rows, "line_id LONG, file_name STRING, value STRING").repartition(8)


def test_loaded_lines_of_a_file_are_stored_together(spark, folder):
    loaded, _ = ingest_lines(_lines_of_two_files(spark), f"{folder}/readings", f"{folder}/quarantine")
    assert loaded.count() == 400
    for table in ("readings", "quarantine"):
        assert _files_by_partition(f"{folder}/{table}") == {"file_name=f0.txt": 1, "file_name=f1.txt": 1}


def test_summaries_of_a_file_and_of_an_hour_are_stored_together(spark, folder):
    summaries.refresh_hourly_summary(_lines_of_two_files(spark), folder)
    for table in ("files", "hours"):
        assert set(_files_by_partition(f"{folder}/{table}").values()) == {1}
