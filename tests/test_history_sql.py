"""The event-history jobs against their DuckDB statements, on a small scale and on the odd tables."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duck_frame, spark_frame
from plantstream.plans import history, observations, tags, upkeep

CASES = [
    ("keyed_readings", history.history_readings, history.KEYED_READINGS_SQL, "sensor_events"),
    ("tag_statistics", history.history_tag_statistics, history.TAG_STATISTICS_SQL, "sensor_events"),
    ("arrival_lag", history.history_arrival_lag, history.ARRIVAL_LAG_SQL, "sensor_events"),
    ("batch_baseline", history.history_batch_baseline, history.BATCH_BASELINE_SQL, "sensor_events"),
    ("baseline_join", history.history_baseline_join, history.BASELINE_JOIN_SQL, "sensor_events"),
    ("windowed_series", history.history_windowed_series, history.WINDOWED_SERIES_SQL, "sensor_events"),
    ("normalized_series", history.history_normalized_series, history.NORMALIZED_SERIES_SQL, "sensor_events"),
    ("standardized_series", history.history_standardized_series, history.STANDARDIZED_SERIES_SQL,
     "sensor_events"),
    ("summary_stats", history.history_summary_stats, history.SUMMARY_STATS_SQL, "sensor_events"),
    ("clean_history", upkeep.clean_history_job, upkeep.CLEAN_HISTORY_SQL, "sensor_events"),
    ("tag_coverage", upkeep.tag_coverage, upkeep.TAG_COVERAGE_SQL, "sensor_events"),
    ("late_tags", tags.late_tags, tags.LATE_TAGS_SQL, "sensor_events"),
    ("tag_master", tags.tag_master_job, tags.TAG_MASTER_SQL, "sensor_events"),
    ("hourly_averages", tags.hourly_averages_job, tags.HOURLY_AVERAGES_SQL, "sensor_events"),
    ("range_check", upkeep.range_check, upkeep.RANGE_CHECK_SQL, "sensor_events,tag_ranges"),
    ("tag_from_path", observations.tag_from_path, observations.TAG_FROM_PATH_SQL, "tag_file_lines"),
]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,table", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, request, scale, name, job, sql, table):
    root = request.getfixturevalue(scale)
    actual = spark_frame(job(spark, root))
    expected = duck_frame(sql, root, tuple(table.split(",")))
    assert len(expected) > 0
    # z-scores of nearly constant windows lose digits to cancellation in any float method, so
    # they are held to 1e-9 of the readings' magnitude (about 1e4 here), not to 1e-9 flat.
    abs_tol = 1e-5 if name == "standardized_series" else 1e-9
    assert_same_rows(actual, expected, rel=1e-9, abs_=abs_tol)
