"""Jobs over the event history (``sensor_events``), timed by each event's own timestamp.

Each function takes a session and the folder holding the tables and returns
the result as a DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream import settings
from plantstream.functions import payloads
from plantstream.functions.timecols import floor_to
from plantstream.operators import deviations, envelope, readings, series, stats
from plantstream.plans import outputs
from plantstream.sources.tables import read_table
from plantstream.streaming.jobs import job_folder

EVENTS_TABLE = "sensor_events"


def history_readings(spark: SparkSession, root: str) -> DataFrame:
    """Usable ``(tag, timestamp, ts, value)`` readings of the event history."""
    return readings.keyed_readings(read_table(spark, root, EVENTS_TABLE))


def history_tag_statistics(spark: SparkSession, root: str) -> DataFrame:
    return stats.tag_statistics(history_readings(spark, root))


def history_batch_baseline(spark: SparkSession, root: str) -> DataFrame:
    return stats.batch_baseline(history_readings(spark, root))


def history_baseline_join(spark: SparkSession, root: str) -> DataFrame:
    return deviations.baseline_join(history_readings(spark, root))


def history_deviation_flags(spark: SparkSession, root: str) -> DataFrame:
    f = deviations.deviation_flags(history_readings(spark, root))
    return f.select("tag", "timestamp", "value", "batch_start", *deviations.FLAG_COLUMNS)


def history_deviation_counts(spark: SparkSession, root: str) -> DataFrame:
    return deviations.deviation_counts(history_readings(spark, root))


def history_windowed_series(spark: SparkSession, root: str) -> DataFrame:
    return series.windowed_series(history_readings(spark, root))


def history_normalized_series(spark: SparkSession, root: str) -> DataFrame:
    return series.normalized_series(history_readings(spark, root))


def history_standardized_series(spark: SparkSession, root: str) -> DataFrame:
    return series.standardized_series(history_readings(spark, root))


def history_summary_stats(spark: SparkSession, root: str) -> DataFrame:
    return stats.summary_stats(history_readings(spark, root))


def history_series_payload(spark: SparkSession, root: str) -> DataFrame:
    return payloads.series_payload(history_windowed_series(spark, root))


def history_stats_payload(spark: SparkSession, root: str) -> DataFrame:
    return payloads.stats_payload(history_summary_stats(spark, root))


def history_deviations_payload(spark: SparkSession, root: str) -> DataFrame:
    return payloads.deviations_payload(history_deviation_counts(spark, root))


def history_stats_envelope(spark: SparkSession, root: str) -> DataFrame:
    """One JSON array of every tag's statistics payload per 120 s window, ``[]`` for empty windows."""
    size_ms, slide_ms = settings.STATS_WINDOW_MS, settings.STATS_SLIDE_MS
    # The first and last window follow from the readings' times alone.
    times = history_readings(spark, root).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
    span = times.where("first is not null").select(
        ((floor_to(F.col("first"), slide_ms) - F.lit(size_ms - slide_ms)) * 1000).alias("lo"),
        (floor_to(F.col("last"), slide_ms) * 1000).alias("hi"))
    return envelope.envelopes(history_stats_payload(spark, root), size_ms=size_ms, slide_ms=slide_ms, span=span)


def history_arrival_lag(spark: SparkSession, root: str,
                        lateness_ms: int = settings.EVENT_LATENESS_MS) -> DataFrame:
    """Per tag, how late its readings arrive: ``(tag, count, min_lag_ms, mean_lag_ms, max_lag_ms, beyond_lateness)``.

    The lag is arrival time (in whole milliseconds, truncated) minus event time, over the usable
    readings; ``beyond_lateness`` counts readings arriving more than
    ``lateness_ms`` after their event time, which a stream watermark of that
    length would drop. One grouped aggregation with a map-side partial step.
    """
    events = read_table(spark, root, EVENTS_TABLE)
    usable = readings.keyed_readings(events.withColumn("_arrival_ms", F.unix_millis("arrival_ts")),
                                     keep=("_arrival_ms",))
    lag = F.col("_arrival_ms") - F.col("timestamp")
    return usable.groupBy("tag").agg(
        F.count(F.lit(1)).alias("count"), F.min(lag).alias("min_lag_ms"), F.avg(lag).alias("mean_lag_ms"),
        F.max(lag).alias("max_lag_ms"), F.sum((lag > F.lit(lateness_ms)).cast("bigint")).alias("beyond_lateness"),
    )


def history_backfill_messages(spark: SparkSession, root: str,
                              outputs_on: tuple[str, ...] = settings.ALL_OUTPUTS) -> DataFrame:
    """All five outputs recomputed from the history by event time: ``(topic, window_start, window_end, value)``.

    Points, windows and the 500 ms batches all follow each event's own
    timestamp, so the result depends only on the table, not on arrival.
    """
    return outputs.output_messages(history_readings(spark, root), outputs_on)


def history_backfill_job(spark: SparkSession, root: str, output: str | None = None,
                         outputs_on: tuple[str, ...] = settings.ALL_OUTPUTS) -> DataFrame:
    """Write the backfill to ``output``, one folder of messages per topic, and return what was written.

    The folders are ``output/topic=<topic>/``; rewriting replaces them, so a
    second run leaves the same rows. Without ``output`` they are written to a new job folder.
    """
    output = output or job_folder(spark, "backfill")
    outputs.write_topic_folders(history_backfill_messages(spark, root, outputs_on), output)
    return outputs.read_topic_folders(spark, output)


# DuckDB statements stating the same results over the tables registered as views under their
# names; the tests compare the jobs above with them.
_HISTORY_READINGS_CTE = """
readings AS (
    SELECT tag_name AS tag, timestamp_ms AS "timestamp", make_timestamp(timestamp_ms * 1000) AS ts, value
    FROM sensor_events
    WHERE tag_name IS NOT NULL AND timestamp_ms IS NOT NULL AND value IS NOT NULL AND isfinite(value)
)"""

KEYED_READINGS_SQL = f"WITH {_HISTORY_READINGS_CTE} SELECT tag, \"timestamp\", ts, value FROM readings"

TAG_STATISTICS_SQL = f"""
WITH {_HISTORY_READINGS_CTE}
SELECT tag, count(*)::BIGINT AS count, avg(value) AS mean,
       CASE WHEN max(value) = min(value) THEN 0.0 ELSE stddev_pop(value) END AS stdev,
       max(value) AS max, min(value) AS min
FROM readings GROUP BY tag"""

ARRIVAL_LAG_SQL = """
WITH r AS (
    SELECT tag_name AS tag, (epoch_us(arrival_ts) // 1000) - timestamp_ms AS lag
    FROM sensor_events
    WHERE tag_name IS NOT NULL AND timestamp_ms IS NOT NULL AND value IS NOT NULL AND isfinite(value)
)
SELECT tag, count(*)::BIGINT AS count, min(lag) AS min_lag_ms, avg(lag) AS mean_lag_ms, max(lag) AS max_lag_ms,
       sum(CASE WHEN lag > 21600000 THEN 1 ELSE 0 END)::BIGINT AS beyond_lateness
FROM r GROUP BY tag"""

BATCH_BASELINE_SQL = f"""
WITH {_HISTORY_READINGS_CTE}
SELECT tag, make_timestamp(("timestamp" // 500) * 500 * 1000) AS batch_start, count(*)::BIGINT AS count,
       avg(value) AS mean, CASE WHEN max(value) = min(value) THEN 0.0 ELSE stddev_pop(value) END AS stdev,
       max(value) AS max, min(value) AS min
FROM readings GROUP BY tag, "timestamp" // 500"""

BASELINE_JOIN_SQL = f"""
WITH {_HISTORY_READINGS_CTE}, b AS (SELECT *, "timestamp" // 500 AS bk FROM readings)
SELECT tag, "timestamp", value, make_timestamp(bk * 500 * 1000) AS batch_start,
       (count(*) OVER w)::BIGINT AS batch_count, avg(value) OVER w AS batch_mean,
       CASE WHEN max(value) OVER w = min(value) OVER w THEN 0.0 ELSE stddev_pop(value) OVER w END AS batch_stdev
FROM b WINDOW w AS (PARTITION BY tag, bk)"""

SUMMARY_STATS_SQL = f"""
WITH {_HISTORY_READINGS_CTE},
w AS (SELECT tag, value, ("timestamp" // 2000 - k) * 2000 AS ws FROM readings, range(60) t(k))
SELECT tag, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 120000) * 1000) AS window_end,
       count(*)::BIGINT AS count, avg(value) AS mean,
       CASE WHEN max(value) = min(value) THEN 0.0 ELSE stddev_pop(value) END AS stdev,
       max(value) AS max, min(value) AS min
FROM w GROUP BY tag, ws"""

_SERIES_WINDOWS_CTE = """
w AS (SELECT tag, "timestamp", value, ("timestamp" // 1000 - k) * 1000 AS ws FROM readings, range(60) t(k))"""

WINDOWED_SERIES_SQL = f"""
WITH {_HISTORY_READINGS_CTE}, {_SERIES_WINDOWS_CTE}
SELECT tag, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       list({{'timestamp': "timestamp", 'value': value}} ORDER BY "timestamp", value) AS "values"
FROM w GROUP BY tag, ws"""

NORMALIZED_SERIES_SQL = f"""
WITH {_HISTORY_READINGS_CTE}, {_SERIES_WINDOWS_CTE}
SELECT tag, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       "timestamp", value,
       CASE WHEN max(value) OVER p = min(value) OVER p THEN 1.0
            ELSE (value - min(value) OVER p) / (max(value) OVER p - min(value) OVER p) END AS normalized
FROM w WINDOW p AS (PARTITION BY tag, ws)"""

STANDARDIZED_SERIES_SQL = f"""
WITH {_HISTORY_READINGS_CTE}, {_SERIES_WINDOWS_CTE}
SELECT tag, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 60000) * 1000) AS window_end,
       "timestamp", value,
       CASE WHEN max(value) OVER p = min(value) OVER p THEN 0.0
            ELSE (value - avg(value) OVER p) / stddev_pop(value) OVER p END AS standardized
FROM w WINDOW p AS (PARTITION BY tag, ws)"""
