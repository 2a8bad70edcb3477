"""Operators checked against brute-force folds, with blocks small enough to split keys."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tempest.operators import aggregates, changelog, lateness, moving, windows
from tempest.plans.tables import readings
from tempest.schemas import LOWEST_DOUBLE

NAN = float("nan")


def _eq(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b or abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


def _same_double(a, b):
    """Unchanged means equal doubles, null after null, NaN after NaN."""
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


@pytest.fixture(scope="module")
def odd_readings(spark, odd):
    return readings(spark, odd).cache()


def _fold_logs(rows):
    """Brute-force change logs from rows (seq, id, temperature) in seq order."""
    count, avg, top = [], [], []
    state = defaultdict(lambda: {"step": 0, "sum": None, "n": 0, "top": (LOWEST_DOUBLE, LOWEST_DOUBLE)})
    for seq, key, t in sorted(rows, key=lambda r: r[0]):
        s = state[key]
        s["step"] += 1
        step = s["step"]
        cnt = step if key is not None else 0
        if step == 1:
            count.append((True, step, key, cnt))
        elif key is not None:
            count += [(False, step, key, cnt - 1), (True, step, key, cnt)]
        before = s["sum"] / s["n"] if s["n"] else None
        if t is not None:
            s["sum"] = t if s["n"] == 0 else s["sum"] + t
            s["n"] += 1
        after = s["sum"] / s["n"] if s["n"] else None
        if step == 1:
            avg.append((True, step, key, after))
        elif not _same_double(before, after):
            avg += [(False, step, key, before), (True, step, key, after)]
        f, sec = s["top"]
        if t is not None and not math.isnan(t):
            if t > f:
                f, sec = t, f
            elif t > sec:
                sec = t
        if step > 1:
            top += [(False, step, key, s["top"][0], 1), (False, step, key, s["top"][1], 2)]
        top += [(True, step, key, f, 1), (True, step, key, sec, 2)]
        s["top"] = (f, sec)
    return count, avg, top


def _key_without(row, value_at):
    return tuple(str(x) for i, x in enumerate(row) if i != value_at)


def _match(got, want, value_at):
    g = {_key_without(r, value_at): r[value_at] for r in got}
    w = {_key_without(r, value_at): r[value_at] for r in want}
    assert g.keys() == w.keys()
    bad = [k for k in w if not _eq(g[k], w[k])]
    assert not bad, bad[:5]


def _withdrawals_match(log):
    """Every withdrawal takes back the value last added for its key, to the last digit."""
    last = {}
    for is_add, step, key, value in sorted(log, key=lambda r: (str(r[2]), r[1], r[0])):
        if not is_add:
            assert _same_double(last[key], value), (key, step, last[key], value)
        last[key] = value


@pytest.mark.parametrize("block", [3, 50, 1 << 20])
def test_means_withdraw_exactly_what_was_added(spark, odd_readings, block):
    _withdrawals_match([tuple(r) for r in changelog.avg_log(odd_readings, block_size=block).collect()])
    # Readings that equal the mean change nothing but the sum's last digits.
    values = [0.1, 0.2, 0.15, 0.15, None, 0.15, 0.3, 0.175, 0.175, 0.7, NAN, 1.0, NAN] * 2
    table = spark.createDataFrame([(k, "a", v) for k, v in enumerate(values)] + [(99, "b", None), (100, "b", 1.0)], "seq long, id string, temperature double")
    log = [tuple(r) for r in changelog.avg_log(table, block_size=block).collect()]
    _withdrawals_match(log)
    assert sorted(r[1] for r in log if r[2] == "a" and r[0]) == [1, 2, 7, 10, 11]


@pytest.mark.parametrize("block", [3, 50, 1 << 20])
def test_change_logs_equal_brute_force(odd_readings, block):
    rows = [(r.seq, r.id, r.temperature) for r in odd_readings.select("seq", "id", "temperature").collect()]
    count, avg, top = _fold_logs(rows)
    got_count = [tuple(r) for r in changelog.count_log(odd_readings, block_size=block).collect()]
    assert sorted(got_count, key=str) == sorted(count, key=str)
    _match([tuple(r) for r in changelog.avg_log(odd_readings, block_size=block).collect()], avg, 3)
    got_top = [tuple(r) for r in changelog.top2_log(odd_readings, block_size=block).collect()]
    _match([(a, s, k, r, v) for a, s, k, v, r in got_top], [(a, s, k, r, v) for a, s, k, v, r in top], 4)


def test_retract_logs_net_to_final_results(odd_readings):
    log = changelog.count_log(odd_readings, block_size=7)
    net = log.groupBy("id").agg(F.sum(F.when(F.col("is_add"), F.col("cnt")).otherwise(-F.col("cnt"))).alias("cnt"))
    final = aggregates.group_count(odd_readings)
    assert sorted(net.collect(), key=str) == sorted(final.collect(), key=str)


def test_top_n_edge_cases(spark):
    # Made-up readings for the test: repeated maxima, NaN, infinities, nulls, a null id.
    rows = [("a", 5.0), ("a", 5.0), ("a", 1.0), ("b", -3.0), ("c", NAN), ("c", 2.0), ("d", NAN), ("e", None),
            ("f", float("-inf")), ("g", float("inf")), (None, 4.0)]
    df = spark.createDataFrame(rows, "id string, temperature double")
    got = {(r.id, r.rank): r.temperature for r in aggregates.top_n(df, "id", "temperature", 2, pad=True).collect()}
    low = LOWEST_DOUBLE
    assert got == {
        ("a", 1): 5.0, ("a", 2): 5.0, ("b", 1): -3.0, ("b", 2): low, ("c", 1): 2.0, ("c", 2): low,
        ("d", 1): low, ("d", 2): low, ("e", 1): low, ("e", 2): low, ("f", 1): low, ("f", 2): low,
        ("g", 1): float("inf"), ("g", 2): low, (None, 1): 4.0, (None, 2): low,
    }
    unpadded = {(r.id, r.rank) for r in aggregates.top_n(df, "id", "temperature", 3, pad=False).collect()}
    assert unpadded == {("a", 1), ("a", 2), ("a", 3), ("b", 1), ("c", 1), ("g", 1), (None, 1)}


@pytest.mark.parametrize("chunk_rows,held", [(1, 1 << 16), (3, 1 << 16), (3, 1), (100, 1 << 16), (1 << 22, 1 << 16)])
def test_moving_frame_equals_sql_window(spark, odd_readings, monkeypatch, chunk_rows, held):
    monkeypatch.setattr(moving, "BROADCAST_CUTS", held)
    timed = odd_readings.where("timestamp IS NOT NULL").withColumn("ts", F.timestamp_seconds("timestamp"))
    got = moving.moving_count_avg(timed, chunk_rows=chunk_rows).select("seq", "cnt", "avg_temperature").collect()
    timed.createOrReplaceTempView("timed")
    want = spark.sql(
        "SELECT seq, count(id) OVER w AS cnt, avg(temperature) OVER w AS avg_temperature FROM timed "
        "WINDOW w AS (PARTITION BY id ORDER BY ts, seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)"
    ).collect()
    w = {r.seq: (r.cnt, r.avg_temperature) for r in want}
    assert len(got) == len(w)
    for r in got:
        assert r.cnt == w[r.seq][0] and _eq(r.avg_temperature, w[r.seq][1]), r


def test_moving_frame_breaks_ties_by_seq(spark):
    rows = [(1, "a", 101, 1.0), (2, "a", 100, 2.0), (3, "a", 102, 3.0), (4, "a", 100, 4.0)]
    df = spark.createDataFrame(rows, "seq long, id string, timestamp long, temperature double")
    timed = df.withColumn("ts", F.timestamp_seconds("timestamp"))
    got = {r.seq: (r.cnt, r.avg_temperature) for r in moving.moving_count_avg(timed, chunk_rows=1).collect()}
    # event-time order: seq 2 (100), 4 (100), 1 (101), 3 (102)
    assert got == {2: (1, 2.0), 4: (2, 3.0), 1: (3, 7.0 / 3), 3: (3, 8.0 / 3)}


@pytest.mark.parametrize("block", [4, 1 << 20])
def test_late_readings_equal_brute_force(odd_readings, block):
    rows = sorted((r.seq, r.timestamp) for r in odd_readings.select("seq", "timestamp").collect() if r.timestamp is not None)
    want, top = {}, None
    for seq, ts in rows:
        if top is not None and (ts // 10 + 1) * 10 <= top - 1:
            want[seq] = top - ts
        top = ts if top is None else max(top, ts)
    got = {r.seq: r.lateness_seconds for r in lateness.late_readings(odd_readings, block_size=block).collect()}
    assert got == want


@pytest.mark.parametrize("preceding", [1, 2, 5])
def test_busy_keys_are_cut_into_even_chunks(spark, preceding):
    # Made-up readings: one key with a reading a second for four hours, then 3,000 in one second, and many small keys.
    busy = spark.range(14_400).selectExpr("id AS seq", "'busy' AS id", "id AS ts")
    burst = spark.range(14_400, 17_400).selectExpr("id AS seq", "'busy' AS id", "14400L AS ts")
    small = spark.range(17_400, 18_400).selectExpr("id AS seq", "concat('s', id % 100) AS id", "id AS ts")
    table = busy.union(burst).union(small)
    placed, group = moving.in_chunks(table, ["id"], "ts", "seq", chunk_rows=1000)
    sizes = {tuple(r)[:-1]: r["count"] for r in placed.groupBy("id", "_run", "_second", "_block").count().collect()}
    assert max(n for cell, n in sizes.items() if cell[0] == "busy") <= 2000
    assert sum(cell[0] != "busy" for cell in sizes) == 100

    # An hour of 3,600 rows is cut by second here; with room for an hour there are few chunks.
    placed, group = moving.in_chunks(table, ["id"], "ts", "seq", chunk_rows=4000)
    carried = moving.carried_rows(placed, group, table.columns, "ts", "seq", preceding)
    chunks = placed.where("id = 'busy'").select("_run", "_second", "_block").distinct().count()
    assert 3 <= chunks <= 6 and carried.count() == (chunks - 1) * preceding

    for chunk_rows in (1000, 4000):
        found = moving.over_preceding(
            table, ["id"], "ts", "seq", preceding, lambda w: {"before": F.lag("seq", preceding).over(w)}, chunk_rows
        )
        wrong = found.where("id = 'busy'").where(~F.col("before").eqNullSafe(F.when(F.col("seq") >= preceding, F.col("seq") - preceding)))
        assert found.count() == 18_400 and wrong.count() == 0


@pytest.mark.parametrize("chunk_rows", [1, 3])
def test_previous_row_equals_lag(spark, odd_readings, chunk_rows):
    timed = odd_readings.where("timestamp IS NOT NULL").select("seq", "id", "timestamp")
    found = moving.over_preceding(timed, ["id"], "timestamp", "seq", 1, lambda w: {"prev": F.lag("timestamp").over(w)}, chunk_rows)
    got = {r.seq: r.prev for r in found.collect()}
    timed.createOrReplaceTempView("timed_lag")
    want = {
        r.seq: r.prev
        for r in spark.sql("SELECT seq, lag(timestamp) OVER (PARTITION BY id ORDER BY timestamp, seq) AS prev FROM timed_lag").collect()
    }
    assert got == want


def test_window_counts_take_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(windows, "ROWS_PER_TASK", 100)
    rows = spark.range(1000).select((F.col("id") % 7).cast("string").alias("id"), F.timestamp_seconds("id").alias("ts"))
    counts = windows.window_count(rows, "10 seconds", "4 seconds")
    assert counts.rdd.getNumPartitions() == 11
    assert counts.agg(F.sum("cnt")).first()[0] == 2500
