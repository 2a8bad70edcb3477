"""Batch queries over readings, checked against DuckDB statements."""

import pytest

from tempest.plans import readings as q
from tests.compare import assert_same

CASES = [
    (q.select_sensor1, q.SELECT_SENSOR1_SQL),
    (q.select_sensor1_sql, q.SELECT_SENSOR1_SQL),
    (q.rename_reorder_readings, q.RENAME_REORDER_READINGS_SQL),
    (q.group_count, q.GROUP_COUNT_SQL),
    (q.group_count_sql, q.GROUP_COUNT_SQL),
    (q.group_avg, q.GROUP_AVG_SQL),
    (q.top2_per_key, q.TOP2_PER_KEY_SQL),
    (q.top3_per_key_unpadded, q.TOP3_PER_KEY_UNPADDED_SQL),
    (q.per_sensor_summary, q.PER_SENSOR_SUMMARY_SQL),
    (q.scaled_string_hash_query, q.SCALED_STRING_HASH_SQL),
    (q.split_words, q.SPLIT_WORDS_SQL),
    (q.left_lateral_split, q.LEFT_LATERAL_SPLIT_SQL),
    (q.split_word_counts, q.SPLIT_WORD_COUNTS_SQL),
    (q.event_time_readings, q.EVENT_TIME_READINGS_SQL),
    (q.tumble_count_10s, q.TUMBLE_COUNT_10S_SQL),
    (q.hop_count_10s_4s, q.HOP_COUNT_10S_4S_SQL),
    (q.hop_count_10s_4s_sql, q.HOP_COUNT_10S_4S_SQL),
    (q.hourly_count_avg, q.HOURLY_COUNT_AVG_SQL),
    (q.daily_top2_per_key, q.DAILY_TOP2_PER_KEY_SQL),
    (q.over_count_avg_3rows, q.OVER_COUNT_AVG_3ROWS_SQL),
    (q.over_count_avg_3rows_sql, q.OVER_COUNT_AVG_3ROWS_SQL),
    (q.sensor1_moving_avg, q.SENSOR1_MOVING_AVG_SQL),
    (q.late_readings_report, q.LATE_READINGS_REPORT_SQL),
    (q.retract_count, q.RETRACT_COUNT_SQL),
    (q.retract_avg, q.RETRACT_AVG_SQL),
    (q.retract_top2, q.RETRACT_TOP2_SQL),
    (q.user_hash_function, q.USER_HASH_FUNCTION_SQL),
    (q.user_hash_function_df, q.USER_HASH_FUNCTION_SQL),
    (q.user_split_function, q.SPLIT_WORDS_SQL),
    (q.user_split_function_df, q.SPLIT_WORDS_SQL),
    (q.user_avg_aggregate, q.GROUP_AVG_SQL),
    (q.user_top2_aggregate, q.TOP2_PER_KEY_SQL),
    (q.device_error_counts, q.DEVICE_ERROR_COUNTS_SQL),
    (q.repeated_readings_report, q.REPEATED_READINGS_REPORT_SQL),
    (q.sensor_gaps_report, q.SENSOR_GAPS_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sf001(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), sql, sf001)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_odd(spark, odd, fn, sql):
    assert_same(fn(spark, odd), sql, odd)
