"""Batch queries over the typed readings table.

Each query takes a session and the folder holding the tables and returns a
DataFrame.  Where a DuckDB statement over the same tables can state the
result, it sits beside the query as ``<NAME>_SQL``; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tempest.functions.strings import scaled_string_hash
from tempest.functions.time import utc_day, with_event_time, with_processing_time
from tempest.functions.user import register_scaled_hash, register_split, split_udtf
from tempest.operators import aggregates, changelog, lateness, lateral, moving, windows
from tempest.operators.user_aggregates import aggregate_by_key, mean_aggregate, top2_aggregate
from tempest.plans.tables import readings

SENSOR_1 = "sensor_1"


# --- projections and filters -------------------------------------------------

SELECT_SENSOR1_SQL = "SELECT seq, id, temperature FROM readings WHERE id = 'sensor_1'"


def select_sensor1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings of exactly ``sensor_1``: ``seq, id, temperature``."""
    r = readings(spark, data_dir)
    return r.select("seq", "id", "temperature").filter(F.col("id") == SENSOR_1)


def select_sensor1_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same rows through Spark SQL on a named view."""
    readings(spark, data_dir).createOrReplaceTempView("sensor")
    return spark.sql("SELECT seq, id, temperature FROM sensor WHERE id = 'sensor_1'")


RENAME_REORDER_READINGS_SQL = 'SELECT seq, id, temperature, "timestamp" AS ts FROM readings'


def rename_reorder_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings as ``seq, id, temperature, ts`` with ``ts`` the epoch seconds."""
    r = readings(spark, data_dir)
    return r.select("seq", "id", "temperature", F.col("timestamp").alias("ts"))


# --- per-key aggregates ------------------------------------------------------

GROUP_COUNT_SQL = "SELECT id, count(id) AS cnt FROM readings GROUP BY id"


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per id, counting non-null ids (the null group counts 0)."""
    return aggregates.group_count(readings(spark, data_dir))


def group_count_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same count written in Spark SQL."""
    readings(spark, data_dir).createOrReplaceTempView("sensor")
    return spark.sql("SELECT id, count(id) AS cnt FROM sensor GROUP BY id")


GROUP_AVG_SQL = "SELECT id, avg(temperature) AS avg_temperature FROM readings GROUP BY id"


def group_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per id."""
    return aggregates.group_avg(readings(spark, data_dir))


_USABLE = "temperature IS NOT NULL AND NOT isnan(temperature) AND temperature <> '-Infinity'::DOUBLE"
_LOWEST = "-1.7976931348623157e308::DOUBLE"


TOP2_PER_KEY_SQL = f"""
WITH keys AS (SELECT DISTINCT id FROM readings),
slots AS (SELECT id, rank FROM keys, (VALUES (1), (2)) v(rank)),
ranked AS (SELECT id, temperature,
                  row_number() OVER (PARTITION BY id ORDER BY temperature DESC) AS rank
           FROM readings WHERE {_USABLE})
SELECT s.id, coalesce(r.temperature, {_LOWEST}) AS temperature, CAST(s.rank AS INTEGER) AS rank
FROM slots s LEFT JOIN ranked r ON s.id IS NOT DISTINCT FROM r.id AND s.rank = r.rank
"""


def top2_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two ranked rows per id, empty ranks padded with the lowest double."""
    return aggregates.top_n(readings(spark, data_dir), "id", "temperature", n=2, pad=True)


TOP3_PER_KEY_UNPADDED_SQL = f"""
SELECT id, temperature, CAST(rank AS INTEGER) AS rank FROM (
  SELECT id, temperature, row_number() OVER (PARTITION BY id ORDER BY temperature DESC) AS rank
  FROM readings WHERE {_USABLE}) WHERE rank <= 3
"""


def top3_per_key_unpadded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three ranked rows per id; ranks an id cannot fill are left out."""
    return aggregates.top_n(readings(spark, data_dir), "id", "temperature", n=3, pad=False)


# JVM string hash in DuckDB: code points, split into UTF-16 surrogates, folded.
_UNITS = (
    "flatten(list_transform(CASE WHEN {v} = '' THEN [] ELSE string_split({v}, '') END, lambda c: "
    "CASE WHEN ord(c) > 65535 THEN [55296 + ((ord(c) - 65536) >> 10), 56320 + ((ord(c) - 65536) & 1023)] "
    "ELSE [ord(c)] END))"
)
_HASH_U32 = "CASE WHEN {v} IS NULL THEN NULL ELSE list_reduce(list_prepend(0::BIGINT, list_transform({units}, lambda u: u::BIGINT)), lambda h, u: (h * 31 + u) % 4294967296) END"


def hash_u32_sql(v: str) -> str:
    """DuckDB expression for the unsigned 32-bit JVM string hash of ``v``."""
    return _HASH_U32.format(v=v, units=_UNITS.format(v=v))


def scale_hash_sql(h: str, factor: float) -> str:
    """DuckDB expression scaling an unsigned hash column ``h`` to a saturated INT."""
    signed = f"(CASE WHEN {h} >= 2147483648 THEN {h} - 4294967296 ELSE {h} END)"
    scaled = f"CAST(trunc(greatest(least({signed} * {float(factor)!r}::DOUBLE, 2147483647), -2147483648)) AS INTEGER)"
    return f"(CASE WHEN {h} IS NULL THEN NULL ELSE {scaled} END)"


PER_SENSOR_SUMMARY_SQL = f"""
WITH stats AS (SELECT id, count(id) AS cnt, avg(temperature) AS avg_temperature FROM readings GROUP BY id),
ranked AS (SELECT id, temperature, row_number() OVER (PARTITION BY id ORDER BY temperature DESC) AS rank
           FROM readings WHERE {_USABLE}),
top AS (SELECT id, max(CASE WHEN rank = 1 THEN temperature END) AS top1,
               max(CASE WHEN rank = 2 THEN temperature END) AS top2 FROM ranked GROUP BY id)
SELECT s.id, s.cnt, s.avg_temperature, coalesce(t.top1, {_LOWEST}) AS top1, coalesce(t.top2, {_LOWEST}) AS top2,
       {scale_hash_sql('s.h', 1.23)} AS hash
FROM (SELECT *, {hash_u32_sql('id')} AS h FROM stats) s LEFT JOIN top t ON s.id IS NOT DISTINCT FROM t.id
"""


def per_sensor_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id: count, mean, two highest temperatures and scaled id hash."""
    return aggregates.per_key_summary(readings(spark, data_dir))


# --- scalar functions and lateral splits -------------------------------------

SCALED_STRING_HASH_SQL = f"SELECT seq, id, {scale_hash_sql('h', 1.23)} AS hash FROM (SELECT seq, id, {hash_u32_sql('id')} AS h FROM readings)"


def scaled_string_hash_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading: the JVM hash of the id scaled by 1.23, saturated to 32 bits."""
    r = readings(spark, data_dir)
    return r.select("seq", "id", scaled_string_hash(F.col("id"), 1.23).alias("hash"))


def _pieces_sql(v: str) -> str:
    return f"(CASE WHEN {v} = '' THEN [''] WHEN rtrim({v}, '_') = '' THEN [] ELSE string_split(rtrim({v}, '_'), '_') END)"


def _utf16_len_sql(w: str) -> str:
    return (
        f"CAST(CASE WHEN {w} IS NULL THEN NULL WHEN {w} = '' THEN 0 ELSE "
        f"list_sum(list_transform(string_split({w}, ''), lambda c: CASE WHEN ord(c) > 65535 THEN 2 ELSE 1 END)) END AS INTEGER)"
    )


SPLIT_WORDS_SQL = f"""
SELECT seq, id, word, {_utf16_len_sql('word')} AS length
FROM (SELECT seq, id, unnest({_pieces_sql('id')}) AS word FROM readings WHERE id IS NOT NULL)
"""


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading paired with the pieces of its id and their UTF-16 lengths."""
    r = readings(spark, data_dir).select("seq", "id")
    return lateral.split_join(r, "id", "_", outer=False)


LEFT_LATERAL_SPLIT_SQL = f"""
SELECT r.seq, r.id, p.word, {_utf16_len_sql('p.word')} AS length
FROM readings r LEFT JOIN LATERAL (SELECT unnest({_pieces_sql('r.id')}) AS word) p ON true
"""


def left_lateral_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`split_words`, keeping readings without pieces once, with nulls."""
    r = readings(spark, data_dir).select("seq", "id")
    return lateral.split_join(r, "id", "_", outer=True)


SPLIT_WORD_COUNTS_SQL = f"""
SELECT word, {_utf16_len_sql('word')} AS length, count(*) AS cnt
FROM (SELECT unnest({_pieces_sql('id')}) AS word FROM readings WHERE id IS NOT NULL) GROUP BY word
"""


def split_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per id piece (site, area, number parts): ``word, length, cnt``."""
    return lateral.word_counts(readings(spark, data_dir), "id", "_")


# --- time --------------------------------------------------------------------

EVENT_TIME_READINGS_SQL = "SELECT seq, id, temperature, make_timestamp(\"timestamp\" * 1000000) AS ts FROM readings"


def event_time_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with ``ts`` as event time (1 s of allowed disorder)."""
    r = readings(spark, data_dir).select("seq", "id", "temperature", "timestamp")
    return with_event_time(r, "timestamp", "ts", "1 second")


def processing_time_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with ``pt``, the wall-clock time the row was processed."""
    r = readings(spark, data_dir).select("seq", "id", "temperature")
    return with_processing_time(r, "pt")


def _event_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    r = readings(spark, data_dir).where(F.col("timestamp").isNotNull())
    return r.select("seq", "id", "temperature", F.timestamp_seconds("timestamp").alias("ts"))


TUMBLE_COUNT_10S_SQL = """
SELECT id, count(id) AS cnt, make_timestamp(((("timestamp" // 10) + 1) * 10) * 1000000) AS window_end
FROM readings WHERE "timestamp" IS NOT NULL GROUP BY id, "timestamp" // 10
"""


def tumble_count_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per id in 10 s tumbling windows: ``id, cnt, window_end``."""
    return windows.window_count(_event_readings(spark, data_dir), "10 seconds")


HOP_COUNT_10S_4S_SQL = """
SELECT id, count(id) AS cnt, make_timestamp((st + 10) * 1000000) AS window_end
FROM (SELECT id, "timestamp" AS sec, (("timestamp" // 4) - k) * 4 AS st
      FROM readings, range(3) r(k) WHERE "timestamp" IS NOT NULL)
WHERE sec < st + 10 GROUP BY id, st
"""


def hop_count_10s_4s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per id in 10 s windows starting every 4 s."""
    return windows.window_count(_event_readings(spark, data_dir), "10 seconds", "4 seconds")


def hop_count_10s_4s_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hopping count as Spark SQL over a named view."""
    _event_readings(spark, data_dir).createOrReplaceTempView("sensor")
    return spark.sql(windows.hop_count_sql("sensor", 10, 4))


HOURLY_COUNT_AVG_SQL = """
SELECT id, make_timestamp(("timestamp" // 3600) * 3600 * 1000000) AS window_start,
       make_timestamp((("timestamp" // 3600) + 1) * 3600 * 1000000) AS window_end,
       count(id) AS cnt, avg(temperature) AS avg_temperature
FROM readings WHERE "timestamp" IS NOT NULL GROUP BY id, "timestamp" // 3600
"""


def hourly_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id and hour: window bounds, count of readings and mean temperature."""
    return windows.window_count_avg(_event_readings(spark, data_dir), "1 hour")


DAILY_TOP2_PER_KEY_SQL = f"""
WITH days AS (SELECT id, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day, temperature
              FROM readings WHERE "timestamp" IS NOT NULL),
keys AS (SELECT DISTINCT id, day FROM days),
slots AS (SELECT id, day, rank FROM keys, (VALUES (1), (2)) v(rank)),
ranked AS (SELECT id, day, temperature,
                  row_number() OVER (PARTITION BY id, day ORDER BY temperature DESC) AS rank
           FROM days WHERE {_USABLE})
SELECT s.id, s.day, coalesce(r.temperature, {_LOWEST}) AS temperature, CAST(s.rank AS INTEGER) AS rank
FROM slots s LEFT JOIN ranked r ON s.id IS NOT DISTINCT FROM r.id AND s.day = r.day AND s.rank = r.rank
"""


def daily_top2_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two ranked rows per id and UTC day, padded with the lowest double."""
    r = readings(spark, data_dir).where(F.col("timestamp").isNotNull())
    days = r.select("id", utc_day("timestamp").alias("day"), "temperature")
    return aggregates.top_n(days, ["id", "day"], "temperature", n=2, pad=True)


OVER_COUNT_AVG_3ROWS_SQL = """
SELECT seq, id, make_timestamp("timestamp" * 1000000) AS ts, count(id) OVER w AS cnt, avg(temperature) OVER w AS avg_temperature
FROM readings WHERE "timestamp" IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY "timestamp", seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def over_count_avg_3rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reading: count and mean over it and up to two earlier readings of its id."""
    out = moving.moving_count_avg(_event_readings(spark, data_dir), "id", "ts", "seq", "temperature", 2)
    return out.select("seq", "id", "ts", "cnt", "avg_temperature")


def over_count_avg_3rows_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same frame through a named SQL window."""
    _event_readings(spark, data_dir).createOrReplaceTempView("sensor")
    return spark.sql(moving.moving_count_avg_sql("sensor", 2))


SENSOR1_MOVING_AVG_SQL = """
SELECT seq, make_timestamp("timestamp" * 1000000) AS ts, count(*) OVER w AS cnt, avg(temperature) OVER w AS avg_temperature
FROM readings WHERE id = 'sensor_1' AND "timestamp" IS NOT NULL
WINDOW w AS (ORDER BY "timestamp", seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def sensor1_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-reading moving count and mean of ``sensor_1`` in event-time order."""
    one = _event_readings(spark, data_dir).where(F.col("id") == SENSOR_1)
    out = moving.moving_count_avg(one, "id", "ts", "seq", "temperature", 2)
    return out.select("seq", "ts", "cnt", "avg_temperature")


LATE_READINGS_REPORT_SQL = """
SELECT seq, id, make_timestamp("timestamp" * 1000000) AS ts, (m - "timestamp") AS lateness_seconds
FROM (SELECT seq, id, "timestamp",
             max("timestamp") OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
      FROM readings WHERE "timestamp" IS NOT NULL)
WHERE m IS NOT NULL AND (("timestamp" // 10) + 1) * 10 <= m - 1
"""


def late_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings arriving after their 10 s window closed under a 1 s watermark."""
    r = readings(spark, data_dir).select("seq", "id", "timestamp")
    return lateness.late_readings(r, "seq", "timestamp", 10, 1)


# --- change logs -------------------------------------------------------------

RETRACT_COUNT_SQL = """
WITH s AS (SELECT id, row_number() OVER w AS step, count(id) OVER w AS cnt FROM readings
           WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT true AS is_add, step, id, cnt FROM s WHERE step = 1 OR id IS NOT NULL
UNION ALL
SELECT false AS is_add, step, id, cnt - 1 AS cnt FROM s WHERE step > 1 AND id IS NOT NULL
"""


def retract_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change log of the running count per id, in arrival (seq) order."""
    return changelog.count_log(readings(spark, data_dir), "id", "seq")


RETRACT_AVG_SQL = """
WITH s AS (SELECT id, temperature AS t, row_number() OVER w AS step,
                  sum(temperature) OVER w / nullif(count(temperature) OVER w, 0) AS a FROM readings
           WINDOW w AS (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
l AS (SELECT id, step, t, a, lag(a) OVER (PARTITION BY id ORDER BY step) AS b FROM s),
c AS (SELECT * FROM l WHERE step = 1
      OR (t IS NOT NULL AND b IS NULL)
      OR (t IS NOT NULL AND (isnan(b) OR isinf(b)) AND a <> b)
      OR (t IS NOT NULL AND NOT isnan(b) AND NOT isinf(b)
          AND (isnan(t) OR isinf(t) OR abs(t - b) > 1e-11 * greatest(1.0, abs(b)))))
SELECT true AS is_add, step, id, a AS avg_temperature FROM c
UNION ALL
SELECT false AS is_add, step, id, b AS avg_temperature FROM c WHERE step > 1
"""


def retract_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change log of the running mean temperature per id, in arrival order."""
    return changelog.avg_log(readings(spark, data_dir), "id", "temperature", "seq")


RETRACT_TOP2_SQL = f"""
WITH v AS (SELECT id, seq, CASE WHEN {_USABLE} THEN temperature END AS t FROM readings),
m AS (SELECT id, seq, t, max(t) OVER (PARTITION BY id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm,
             row_number() OVER (PARTITION BY id ORDER BY seq) AS step FROM v),
r AS (SELECT id, step,
             coalesce(max(t) OVER w, {_LOWEST}) AS f,
             coalesce(max(CASE WHEN t IS NOT NULL AND pm IS NOT NULL THEN least(t, pm) END) OVER w, {_LOWEST}) AS s
      FROM m WINDOW w AS (PARTITION BY id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
l AS (SELECT id, step, f, s, lag(f) OVER (PARTITION BY id ORDER BY step) AS pf,
             lag(s) OVER (PARTITION BY id ORDER BY step) AS ps FROM r)
SELECT true AS is_add, step, id, f AS temperature, 1 AS rank FROM l
UNION ALL SELECT true, step, id, s, 2 FROM l
UNION ALL SELECT false, step, id, pf, 1 FROM l WHERE step > 1
UNION ALL SELECT false, step, id, ps, 2 FROM l WHERE step > 1
"""


def retract_top2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change log of the running two highest temperatures per id."""
    return changelog.top2_log(readings(spark, data_dir), "id", "temperature", "seq")


# --- user functions ----------------------------------------------------------

USER_HASH_FUNCTION_SQL = f"SELECT seq, id, {scale_hash_sql('h', 2.0)} AS hash FROM (SELECT seq, id, {hash_u32_sql('id')} AS h FROM readings)"


def user_hash_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scaled hash as a user scalar function with factor 2.0, through SQL."""
    register_scaled_hash(spark, "hashCode", 2.0)
    readings(spark, data_dir).createOrReplaceTempView("sensor")
    return spark.sql("SELECT seq, id, hashCode(id) AS hash FROM sensor")


def user_hash_function_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same user function called from DataFrame code."""
    fn = register_scaled_hash(spark, "hashCode", 2.0)
    r = readings(spark, data_dir)
    return r.select("seq", "id", fn(F.col("id")).alias("hash"))


def user_split_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id split as a user table function, joined laterally from SQL."""
    register_split(spark, "split_words", "_")
    readings(spark, data_dir).createOrReplaceTempView("sensor")
    return spark.sql("SELECT seq, id, t.word, t.length FROM sensor, LATERAL split_words(id) t")


def user_split_function_df(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same table function joined laterally from DataFrame code."""
    fn = split_udtf("_")
    r = readings(spark, data_dir).select("seq", "id")
    return r.lateralJoin(fn(F.col("id").outer())).select("seq", "id", "word", "length")


def user_avg_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean temperature per id by a user aggregate with a sum-and-count accumulator."""
    return aggregate_by_key(readings(spark, data_dir), mean_aggregate, "id", "temperature")


def user_top2_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two highest temperatures per id by a user table aggregate."""
    return aggregate_by_key(readings(spark, data_dir), top2_aggregate, "id", "temperature")


# --- data-quality reports ----------------------------------------------------

DEVICE_ERROR_CODE = -999.9

DEVICE_ERROR_COUNTS_SQL = """
SELECT id, CAST(make_timestamp("timestamp" * 1000000) AS DATE) AS day,
       count(*) FILTER (WHERE temperature = -999.9) AS error_cnt, count(*) AS total_cnt
FROM readings WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""


def device_error_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per id and UTC day: readings carrying the device error code -999.9, and all readings."""
    r = readings(spark, data_dir).where(F.col("timestamp").isNotNull())
    day = utc_day("timestamp").alias("day")
    is_error = (F.col("temperature") == DEVICE_ERROR_CODE).cast("int")
    return r.groupBy("id", day).agg(
        F.coalesce(F.sum(is_error), F.lit(0)).cast("bigint").alias("error_cnt"), F.count(F.lit(1)).alias("total_cnt")
    )


REPEATED_READINGS_REPORT_SQL = """
SELECT seq, id, "timestamp", temperature, first_seq FROM (
  SELECT seq, id, "timestamp", temperature,
         min(seq) OVER (PARTITION BY id, "timestamp", temperature) AS first_seq FROM readings)
WHERE seq > first_seq
"""


def repeated_readings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that repeat an earlier reading's id, timestamp and temperature.

    Each repeat is listed with the ``seq`` of the first reading it repeats.
    Groups compare null-safely (null equals null, NaN equals NaN).  The
    first ``seq`` per group comes from a partial aggregate, joined back.
    """
    r = readings(spark, data_dir)
    first = r.groupBy("id", "timestamp", "temperature").agg(F.min("seq").alias("first_seq"))
    right = first.select(
        F.col("id").alias("_i"), F.col("timestamp").alias("_t"), F.col("temperature").alias("_v"), "first_seq"
    )
    cond = [r["id"].eqNullSafe(right["_i"]), r["timestamp"].eqNullSafe(right["_t"]), r["temperature"].eqNullSafe(right["_v"])]
    joined = r.join(right, on=cond, how="inner")
    return joined.where(F.col("seq") > F.col("first_seq")).select("seq", "id", "timestamp", "temperature", "first_seq")


GAP_SECONDS = 15 * 60

SENSOR_GAPS_REPORT_SQL = """
SELECT seq, id, make_timestamp("timestamp" * 1000000) AS ts, make_timestamp(prev * 1000000) AS prev_ts,
       "timestamp" - prev AS gap_seconds
FROM (SELECT seq, id, "timestamp",
             lag("timestamp") OVER (PARTITION BY id ORDER BY "timestamp", seq) AS prev
      FROM readings WHERE "timestamp" IS NOT NULL)
WHERE "timestamp" - prev > 900
"""


def sensor_gaps_report(spark: SparkSession, data_dir: str, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Readings that follow their id's previous reading (event-time order) by more than ``gap_seconds``.

    Silent stretches point at a sensor or gateway that stopped sending.  The
    previous reading comes from the chunks of :mod:`tempest.operators.moving`,
    so a busy sensor is not gathered into one task.
    """
    r = readings(spark, data_dir).where(F.col("timestamp").isNotNull()).select("seq", "id", "timestamp")
    gaps = moving.over_preceding(r, ["id"], "timestamp", "seq", 1, lambda w: {"prev": F.lag("timestamp").over(w)})
    return gaps.where(F.col("timestamp") - F.col("prev") > gap_seconds).select(
        "seq",
        "id",
        F.timestamp_seconds("timestamp").alias("ts"),
        F.timestamp_seconds("prev").alias("prev_ts"),
        (F.col("timestamp") - F.col("prev")).alias("gap_seconds"),
    )
