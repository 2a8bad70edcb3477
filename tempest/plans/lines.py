"""Queries over raw sensor lines: scans, parsing, reports, loads and sinks.

Two inputs appear here.  ``reading_lines`` is a table of lines already
read (``line_id, file_name, value``); folders of text files are read with
:mod:`tempest.sources.text`.  Parsing follows :mod:`tempest.sources.readings`
(comma-separated, no quoting, strict) or :mod:`tempest.sources.csv`
(standard CSV with a declared schema).  Strict jobs fail on the first bad
line; reports list every bad line with its reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.functions.strings import scaled_string_hash
from tempest.functions.user import register_scaled_hash, register_split
from tempest.operators import changelog, lateral
from tempest.schemas import READING_SCHEMA
from tempest.sources import csv as csvsrc
from tempest.sources import readings as parse
from tempest.sources.sinks import csv_sink, insert_into
from tempest.sources.stored import replace_partitions
from tempest.sources.text import read_lines, read_numbered_lines
from tempest.sources.topic import encode_messages
from tempest.plans.tables import clean_lines, reading_lines

SENSOR_1 = "sensor_1"


# --- over the table of lines -------------------------------------------------


def parse_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings of every line; the run fails on the first malformed line."""
    return parse.parse_lines(clean_lines(spark, data_dir), keep=["line_id"], where=F.col("line_id").cast("string"))


MALFORMED_LINES_REPORT_SQL = r"""
WITH f AS (SELECT line_id, file_name, value, string_split(regexp_replace(value, '\r$', ''), ',') AS p FROM reading_lines),
k AS (SELECT *, coalesce(list_max(list_transform(p, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0) AS kept,
             regexp_replace(p[2], '^[ \t]+|[ \t]+$', '', 'g') AS ts_text,
             regexp_replace(p[3], '^\s+|\s+$', '', 'g') AS t_text FROM f)
SELECT line_id, file_name, value,
       CASE WHEN kept < 3 THEN 'too_few_fields'
            WHEN NOT regexp_full_match(ts_text, '[+-]?[0-9]+') OR TRY_CAST(ts_text AS BIGINT) IS NULL THEN 'bad_timestamp'
            WHEN NOT (regexp_full_match(t_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                      OR t_text IN ('NaN', 'Infinity', '+Infinity', '-Infinity')) THEN 'bad_temperature'
       END AS reason
FROM k WHERE reason IS NOT NULL
"""


def malformed_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line the strict parser rejects: ``line_id, file_name, value, reason``."""
    return parse.malformed_lines(reading_lines(spark, data_dir), keep=["line_id", "file_name"])


def ingest_lines(lines: DataFrame, readings_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Load lines into a typed readings table and a quarantine table.

    Well-formed lines go to ``readings_path``, malformed ones with their
    reason to ``quarantine_path``; neither stops the run.  Both tables are
    partitioned by source file.  A file that is loaded again replaces all its
    earlier rows in both, also where it has none of a kind any more: each
    partition holds one row without a ``line_id`` that marks it as loaded.
    Returns both tables as read back, without the marks.
    """
    classified = parse.classify_lines(lines)
    good, bad = F.col("reason").isNull(), F.col("reason").isNotNull()
    files = lines.select("file_name").distinct()

    def replace(rows: DataFrame, path: str) -> DataFrame:
        marked = rows.unionByName(files, allowMissingColumns=True)
        replace_partitions(marked, path, "file_name")
        # A declared schema, as file names made of digits would be read as numbers.
        return lines.sparkSession.read.schema(marked.schema).parquet(path).where(F.col("line_id").isNotNull())

    loaded = replace(classified.where(good).select("line_id", "file_name", "id", "timestamp", "temperature"), readings_path)
    quarantined = replace(classified.where(bad).select("line_id", "file_name", "value", "reason"), quarantine_path)
    columns = lambda table, *names: table.select("line_id", "file_name", *names)
    return columns(loaded, "id", "timestamp", "temperature"), columns(quarantined, "value", "reason")


def csv_rejected_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line the declared-schema CSV scan rejects, with the reason."""
    return csvsrc.rejected_records(reading_lines(spark, data_dir), "value", READING_SCHEMA, keep=["line_id", "file_name"])


# --- over folders of text files ----------------------------------------------


def text_lines_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file of ``folder``: ``file_name, value``."""
    return read_lines(spark, folder)


def csv_declared_scan(spark: SparkSession, folder: str, table_name: str = "sensor") -> DataFrame:
    """Headerless CSV files as the named table ``id, timestamp, temperature``."""
    return csvsrc.scan_csv(spark, folder, READING_SCHEMA, table_name)


def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Strictly parsed readings of a folder with their ``line_id``."""
    lines = read_numbered_lines(spark, folder)
    return parse.parse_lines(lines, keep=["line_id"], where=F.concat_ws(": ", "file_name", "value"))


def lines_sql_filter_sensor1(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a folder of sensor files and select ``sensor_1`` through SQL."""
    lines = read_lines(spark, folder)
    parse.parse_lines(lines, keep=[], where=F.concat_ws(": ", "file_name", "value")).createOrReplaceTempView("sensor")
    return spark.sql("SELECT id, temperature FROM sensor WHERE id = 'sensor_1'")


def lines_filter_sensor1(spark: SparkSession, folder: str) -> DataFrame:
    """The same selection written with DataFrame calls."""
    lines = read_lines(spark, folder)
    readings = parse.parse_lines(lines, keep=[], where=F.concat_ws(": ", "file_name", "value"))
    return readings.select("id", "temperature").filter(F.col("id") == SENSOR_1)


def csv_table_filter_sensor1(spark: SparkSession, folder: str) -> DataFrame:
    """Scan CSV files through the declared schema and select ``sensor_1``."""
    table = csvsrc.scan_csv(spark, folder, READING_SCHEMA, "sensor")
    return table.select("id", "temperature").filter(F.col("id") == SENSOR_1)


def csv_table_count_retract(spark: SparkSession, folder: str) -> DataFrame:
    """Change log of the running count per id over the CSV table, in line order."""
    table = csvsrc.scan_numbered_csv(spark, folder, READING_SCHEMA)
    return changelog.count_log(table, "id", "line_id")


def lines_filter_to_csv_folder(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Parse, rename to ``(id, temperature, ts)``, keep ``sensor_1``, write CSV.

    The result binds by position into a sink declared ``(id STRING,
    temperature DOUBLE)``; the rows are returned as read back from it.
    """
    lines = read_lines(spark, folder)
    readings = parse.parse_lines(lines, keep=[], where=F.concat_ws(": ", "file_name", "value"))
    renamed = readings.select("id", "temperature", F.col("timestamp").alias("ts"))
    kept = renamed.filter(F.col("id") == SENSOR_1).select("id", "temperature")
    sink = csv_sink("sensor_out", "id STRING, temperature DOUBLE", out_folder)
    insert_into(kept, sink)
    return csvsrc.read_csv_folder(spark, out_folder, sink.schema)


def lines_id_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Per parsed line: ``line_id, id, ts`` and the scaled id hash (factor 1.23)."""
    readings = parsed_lines(spark, folder)
    return readings.select(
        "line_id", "id", F.timestamp_seconds("timestamp").alias("ts"), scaled_string_hash(F.col("id"), 1.23).alias("hash")
    )


def lines_id_hash_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The same rows through SQL with the hash registered as ``hashCode``."""
    register_scaled_hash(spark, "hashCode", 1.23)
    parsed_lines(spark, folder).withColumn("ts", F.timestamp_seconds("timestamp")).createOrReplaceTempView("sensor")
    return spark.sql("SELECT line_id, id, ts, hashCode(id) AS hash FROM sensor")


def lines_id_split(spark: SparkSession, folder: str) -> DataFrame:
    """Per parsed line and id piece: ``line_id, id, ts, word, length``."""
    readings = parsed_lines(spark, folder).select("line_id", "id", F.timestamp_seconds("timestamp").alias("ts"))
    return lateral.split_join(readings, "id", "_", outer=False)


def lines_id_split_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The same rows through SQL with the split registered as a table function."""
    register_split(spark, "split", "_")
    parsed_lines(spark, folder).withColumn("ts", F.timestamp_seconds("timestamp")).createOrReplaceTempView("sensor")
    return spark.sql("SELECT line_id, id, ts, t.word, t.length FROM sensor, LATERAL split(id) t")


def lines_running_avg_retract(spark: SparkSession, folder: str) -> DataFrame:
    """Change log of the running mean per id over parsed lines, in line order."""
    return changelog.avg_log(parsed_lines(spark, folder), "id", "temperature", "line_id")


def lines_running_top2_retract(spark: SparkSession, folder: str) -> DataFrame:
    """Change log of the running top-2 per id over parsed lines, in line order."""
    return changelog.top2_log(parsed_lines(spark, folder), "id", "temperature", "line_id")


def lines_to_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Messages for topic ``sensor``, one per parsed line, with no key.

    ``line_id`` rides along as a message header so each message can be tied
    to its line.
    """
    readings = parsed_lines(spark, folder)
    messages = encode_messages(readings, ["id", "timestamp", "temperature"], keep=["line_id"])
    header = F.array(F.struct(F.lit("line_id").alias("key"), F.col("line_id").cast("string").cast("binary").alias("value")))
    return messages.withColumn("headers", header)


def lines_to_topic_loader(spark: SparkSession, folder: str, records_path: str, bootstrap_servers: str | None = None) -> DataFrame:
    """Load a folder of sensor files into topic ``sensor``; return what was written.

    The written messages are read back and decoded with the declared reading
    schema, each tied to its line by the ``line_id`` header.
    """
    messages = lines_to_topic(spark, folder)
    records = messages.select(
        "key", F.col("value").cast("binary").alias("value"), F.lit("sensor").alias("topic"), "headers"
    )
    if bootstrap_servers:
        records.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save()
        return messages.select("line_id")
    records.write.mode("append").parquet(records_path)
    back = spark.read.parquet(records_path)
    line_id = F.expr("cast(cast(filter(headers, h -> h.key = 'line_id')[0].value as string) as bigint)")
    decoded_rows = back.select(line_id.alias("line_id"), F.col("value").cast("string").alias("_v"))
    record, reason = csvsrc.decode_record(F.col("_v"), READING_SCHEMA)
    return decoded_rows.select("line_id", record.alias("r")).select(
        "line_id", *[F.col("r")[f.name].alias(f.name) for f in READING_SCHEMA.fields]
    )

