"""Line parsing, CSV records, text folders, topics and sinks on rows built here."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from tempest.schemas import READING_SCHEMA, TOPIC_RECORD_SCHEMA
from tempest.sources import csv as csvsrc
from tempest.sources import readings as parse
from tempest.sources.topic import bad_messages, decode_readings, encode_messages

NAN = float("nan")

# Made-up sensor lines for the test, many of them malformed on purpose.
LINES = [
    ("a,1,2.5,extra", None, ("a", 1, 2.5)),
    (",1,2", None, ("", 1, 2.0)),
    ("a,1", "too_few_fields", None),
    ("a,x,2", "bad_timestamp", None),
    ("a,,2", "bad_timestamp", None),
    ("id,timestamp,temperature", "bad_timestamp", None),
    ("a, 5\t,3.580E+01", None, ("a", 5, 35.8)),
    ("a,+7,NaN\r", None, ("a", 7, NAN)),
    ("a,1,-Infinity", None, ("a", 1, float("-inf"))),
    ("", "too_few_fields", None),
    ("   ", "too_few_fields", None),
    ("a,1,,", "too_few_fields", None),
    ("a,1,,ok", "bad_temperature", None),
    ("a,1,1.0d", "bad_temperature", None),
    ("a,99999999999999999999,1", "bad_timestamp", None),
    ('"sensor_1,b",1,2', None, ('"sensor_1', None, None)),
    (" x ,1, .5 ", None, (" x ", 1, 0.5)),
]


@pytest.fixture(scope="module")
def lines_df(spark):
    return spark.createDataFrame([(i, "f.txt", v) for i, (v, _, _) in enumerate(LINES)], "line_id long, file_name string, value string")


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and a != a:
        return b != b
    return a == b


def test_line_reasons(spark, lines_df):
    got = {r.line_id: r for r in parse.classify_lines(lines_df).collect()}
    for i, (value, reason, parsed) in enumerate(LINES):
        if value.startswith('"sensor_1,b"'):
            # no quoting: the comma inside the quotes cuts the id
            assert got[i].reason == "bad_timestamp"
            continue
        assert got[i].reason == reason, value
        if parsed:
            assert all(_same(a, b) for a, b in zip((got[i].id, got[i].timestamp, got[i].temperature), parsed)), value


def test_strict_parse_fails_on_a_bad_line(spark, lines_df):
    with pytest.raises(PySparkException, match="malformed sensor line"):
        parse.parse_lines(lines_df, keep=["line_id"]).select("id").collect()


def test_strict_parse_checks_unused_columns(spark):
    df = spark.createDataFrame([(1, "f", "sensor_1,x,1.0")], "line_id long, file_name string, value string")
    with pytest.raises(PySparkException, match="bad_timestamp"):
        parse.parse_lines(df, keep=["line_id"]).select("id", "temperature").where("id = 'sensor_1'").collect()


def test_quarantine_equals_report(spark, lines_df):
    report = sorted((r.line_id, r.reason) for r in parse.malformed_lines(lines_df, keep=["line_id"]).collect())
    good = parse.well_formed_lines(lines_df, keep=["line_id"]).count()
    assert len(report) + good == len(LINES)


# Made-up CSV records for the test, several deliberately broken.
CSV = [
    ('"a,b",1,2', None, ("a,b", 1, 2.0)),
    ('"",1,2', None, ("", 1, 2.0)),
    (",1,2", None, (None, 1, 2.0)),
    ("a,,", None, ("a", None, None)),
    ('"x""y",-3, 4.5 ', None, ('x"y', -3, 4.5)),
    ('a"b,1,2', None, ('a"b', 1, 2.0)),
    ('"a"b,1,2', "bad_quoting", None),
    ('"a,1,2', "bad_quoting", None),
    ("a,1,2,3", "field_count", None),
    ("a,1", "field_count", None),
    ("a, 1,2", "bad_timestamp", None),
    ("id,timestamp,temperature", "bad_timestamp", None),
    ("a,1,warm", "bad_temperature", None),
    ("a,1,Infinity", None, ("a", 1, float("inf"))),
]


def test_csv_record_rules(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _, _) in enumerate(CSV)], "line_id long, value string")
    got = {r.line_id: r for r in csvsrc.decode_records(df, "value", READING_SCHEMA, keep=["line_id"]).collect()}
    for i, (value, reason, parsed) in enumerate(CSV):
        assert got[i].reason == reason, value
        if parsed:
            assert (got[i].id, got[i].timestamp, got[i].temperature) == parsed, value


def test_rejected_report_skips_empty_lines(spark):
    df = spark.createDataFrame([(1, ""), (2, "\r"), (3, "a,1,2\r"), (4, '"a,1,2')], "line_id long, value string")
    got = sorted((r.line_id, r.reason) for r in csvsrc.rejected_records(df, "value", keep=["line_id"]).collect())
    assert got == [(4, "bad_quoting")]


# Made-up ids for the test: every character class that needs quoting or must survive.
TRICKY = ["plain", "", None, " lead", "trail ", "\ttab", 'q"uote', "com,ma", "cr\rx", "line\nbreak", "both\r\nends\r\n", "\n", "\r", "温度", "😀", "é", '"', ","]
DOUBLES = [35.8, -0.0, NAN, float("inf"), float("-inf"), 1e-300, 1.7976931348623157e308, None, 3.141592653589793, -999.9]


def test_record_encoding_round_trips(spark):
    rows = [(i, TRICKY[i % len(TRICKY)], DOUBLES[i % len(DOUBLES)]) for i in range(len(TRICKY) * len(DOUBLES))]
    df = spark.createDataFrame(rows, "seq long, id string, temperature double")
    msgs = encode_messages(df, ["id", "temperature"], keep=["seq"])
    schema = T.StructType([READING_SCHEMA["id"], READING_SCHEMA["temperature"]])
    back = csvsrc.decode_records(msgs, "value", schema, keep=["seq"]).collect()
    assert all(r.reason is None for r in back)
    by_seq = {r.seq: (r.id, r.temperature) for r in back}
    for seq, i, t in rows:
        got_id, got_t = by_seq[seq]
        assert got_id == i
        assert _same(got_t, t) and (t is None or t != 0 or str(got_t) == str(t))


def test_csv_folder_round_trip(spark, scratch_dir):
    rows = [(TRICKY[i % len(TRICKY)], DOUBLES[i % len(DOUBLES)]) for i in range(len(TRICKY) * len(DOUBLES))]
    df = spark.createDataFrame(rows, "id string, temperature double")
    folder = tempfile.mkdtemp(dir=scratch_dir.replace("file:", "")) + "/out"
    csvsrc.write_csv_folder(df, folder)
    back = csvsrc.read_csv_folder(spark, folder, df.schema).collect()
    assert sorted(map(_text_key, back)) == sorted(map(_text_key, rows))


def _text_key(row):
    return str(row[0]), str(row[1])


def _write(root, name, data: bytes):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_topic_decoding_and_bad_messages(spark):
    from datetime import datetime

    t = datetime(2025, 3, 3)
    # Made-up topic messages for the test, one with invalid UTF-8 and one cut short.
    rows = [
        (None, b"sensor_1,1,2.5", "sensor", 0, 0, t, 0),
        (b"k", b'"a,b",2,', "sensor", 0, 1, t, 0),
        (None, None, "sensor", 0, 2, t, 0),
        (None, b"\xff\xfe,1,2", "sensor", 1, 0, t, 0),
        (None, b"x,1", "sensor", 1, 1, t, 0),
    ]
    records = spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)
    bad = sorted((r.partition, r.offset, r.reason) for r in bad_messages(records).collect())
    assert bad == [(1, 0, "bad_utf8"), (1, 1, "field_count")]
    good = decode_readings(records.where("partition = 0"))
    assert sorted((r.offset, r.id, r.timestamp, r.temperature) for r in good.collect()) == [(0, "sensor_1", 1, 2.5), (1, "a,b", 2, None)]
    with pytest.raises(PySparkException, match="undecodable message"):
        decode_readings(records).collect()


def test_quarantine_load_rerun_adds_nothing(spark, scratch_dir, lines_df):
    from tempest.plans.lines import ingest_lines

    root = tempfile.mkdtemp(dir=scratch_dir.replace("file:", ""))
    first, bad = ingest_lines(lines_df, f"{root}/readings", f"{root}/quarantine")
    n_good, n_bad = first.count(), bad.count()
    again, bad_again = ingest_lines(lines_df, f"{root}/readings", f"{root}/quarantine")
    assert (again.count(), bad_again.count()) == (n_good, n_bad)
    assert n_good + n_bad == len(LINES)
    report = {(r.line_id, r.reason) for r in parse.malformed_lines(lines_df, keep=["line_id"]).collect()}
    assert {(r.line_id, r.reason) for r in bad_again.collect()} == report


def test_a_file_sent_again_replaces_its_rows_in_both_tables(spark, scratch_dir):
    from tempest.plans.lines import ingest_lines

    lines = lambda *rows: spark.createDataFrame([(k, "20250303", v) for k, v in enumerate(rows)], "line_id long, file_name string, value string")
    paths = f"{scratch_dir}/again/readings", f"{scratch_dir}/again/quarantine"
    ingest_lines(lines("s,1,2.0", "broken"), *paths)
    loaded, rejected = ingest_lines(lines("s,1,2.0", "s,2,3.0"), *paths)
    assert [r.file_name for r in loaded.collect()] == ["20250303"] * 2
    assert rejected.count() == 0
