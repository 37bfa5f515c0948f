"""Jobs that keep the landed data sound: corrections, impossible readings, redelivery, and tags to watch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstream.operators.readings import keyed_readings
from plantstream.plans.history import EVENTS_TABLE, history_deviation_counts, history_readings
from plantstream.plans.messages import MESSAGES_TABLE
from plantstream.sources.messages import EVENT_COLUMNS, decode_events, decode_frame
from plantstream.sources.tables import read_table
from plantstream.streaming import eventlog
from plantstream.streaming.jobs import job_folder

HOT_TAGS = 5
HOUR_MS = 3_600_000
LOGGED_EVENT = ("tag_name string, measurement_type string, tag_id string, tag_type string, train string, process_block string, "
                "timestamp long, value double, kafka_ts timestamp")


def clean_history_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One reading per tag and time, the last to arrive, written to ``output`` and read back.

    Of readings that arrived at the same instant the greatest stays. Without
    ``output`` the table goes to a new job folder.
    """
    output = output or job_folder(spark, "clean-history")
    usable = keyed_readings(read_table(spark, root, EVENTS_TABLE), keep=("arrival_ts",))
    last = usable.groupBy("tag", "timestamp").agg(F.max(F.struct("arrival_ts", "value")).alias("last"))
    last.select("tag", "timestamp", "last.value", "last.arrival_ts").write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def range_check(spark: SparkSession, root: str) -> DataFrame:
    """Every reading outside its tag's registered range, with the range; a null or NaN bound limits nothing."""
    ranges = read_table(spark, root, "tag_ranges").withColumnRenamed("tag_name", "tag")
    low, high = (F.nanvl(F.col(bound), F.lit(None).cast("double")) for bound in ("range_low", "range_high"))
    outside = F.coalesce(F.col("value") < low, F.lit(False)) | F.coalesce(F.col("value") > high, F.lit(False))
    return history_readings(spark, root).join(ranges, "tag").where(outside).select(
        "tag", "timestamp", "value", "unit", "range_low", "range_high")


def unregistered_tags(spark: SparkSession, root: str) -> DataFrame:
    """``(tag, readings)`` for each tag that sends readings but has no registered range."""
    ranges = read_table(spark, root, "tag_ranges").select(F.col("tag_name").alias("tag"))
    counts = history_readings(spark, root).groupBy("tag").agg(F.count(F.lit(1)).alias("readings"))
    return counts.join(ranges, "tag", "left_anti")


def range_check_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The readings outside their tag's range; the tags that have none to check against are written to ``output``.

    ``output`` must not exist yet; it gets the rows of :func:`unregistered_tags`. Without it
    they go to a new job folder.
    """
    unregistered_tags(spark, root).write.parquet(output or job_folder(spark, "unregistered-tags"))
    return range_check(spark, root)


def deviation_hot_tags(spark: SparkSession, root: str, most: int = HOT_TAGS) -> DataFrame:
    """Per sliding 120 s window, the tags ranked first by readings above their batch mean + 2 sd.

    Equal counts share a rank, so a window can have more than ``most`` rows;
    tags without such readings are never listed.
    """
    first = Window.partitionBy("window_start").orderBy(F.desc("above_2sd"))
    counts = history_deviation_counts(spark, root).where("above_2sd > 0")
    return counts.withColumn("rank", F.rank().over(first)).where(F.col("rank") <= most).select(
        "window_start", "window_end", "rank", "tag", "above_2sd")


def redelivered_records(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: its records, distinct offsets, copies of offsets, and events sent again.

    An event counts as sent again at every offset whose key and text are
    those of a smaller offset of the partition.
    """
    place = ("topic", "kafka_partition")
    offsets = read_table(spark, root, MESSAGES_TABLE).groupBy(*place, "kafka_offset").agg(
        F.count(F.lit(1)).alias("records"), F.min(F.struct("msg_key", "value")).alias("sent"))
    same = offsets.groupBy(*place, "sent").agg(
        F.sum("records").alias("records"), F.count(F.lit(1)).alias("offsets")).select(*place, "records", "offsets", "sent.value")
    decoded = decode_frame(same, keep=(*place, "records", "offsets"))
    return decoded.groupBy(*place).agg(
        F.sum("records").alias("records"), F.sum("offsets").alias("offsets"),
        F.sum(F.col("records") - F.col("offsets")).alias("copies"),
        F.sum(F.when(F.col("_valid"), F.col("offsets") - 1).otherwise(0)).cast("bigint").alias("resent"))


def events_once_per_offset(spark: SparkSession, root: str) -> DataFrame:
    """The valid events with each topic offset once; ``resent`` marks those that a smaller offset already held."""
    place = ("topic", "kafka_partition", "kafka_offset")
    once = read_table(spark, root, MESSAGES_TABLE).groupBy(*place).agg(F.min(F.struct("msg_key", "value")).alias("sent"))
    first = F.min("kafka_offset").over(Window.partitionBy("topic", "kafka_partition", "sent"))
    marked = once.select(*place, "sent.value", (F.col("kafka_offset") > first).alias("resent"))
    return decode_events(marked, keep=(*place, "resent")).select(*place, *EVENT_COLUMNS, "resent")


def tag_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per tag and hour: its readings, against its median hour, and the longest time without one (ms).

    The hours are those in which any tag has a reading; a tag's silent hours
    are included. Their number is that of the hours covered, so one row holds them.
    """
    hour = F.col("timestamp") - F.pmod("timestamp", F.lit(HOUR_MS))
    timed = history_readings(spark, root).select("tag", "timestamp", hour.alias("hour"))
    before = F.lag("timestamp").over(Window.partitionBy("tag", "hour").orderBy("timestamp"))
    counts = timed.withColumn("gap", F.col("timestamp") - F.coalesce(before, "hour")).groupBy("tag", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.greatest(F.max("gap"), F.first("hour") + HOUR_MS - F.max("timestamp")).alias("longest_gap_ms"))
    hours = timed.agg(F.collect_set("hour").alias("hours"))
    every = timed.select("tag").distinct().crossJoin(F.broadcast(hours)).select("tag", F.explode("hours").alias("hour"))
    usual = F.median("readings").over(Window.partitionBy("tag"))
    return (
        every.join(counts, ["tag", "hour"], "left").na.fill({"readings": 0, "longest_gap_ms": HOUR_MS})
        .withColumn("usual", usual)
        .select("tag", F.timestamp_millis("hour").alias("hour_start"), "readings", "usual",
                F.try_divide(F.col("readings"), F.col("usual")).alias("coverage"), "longest_gap_ms")
    )


def merge_event_log(spark: SparkSession, log: str) -> DataFrame:
    """Merge the small files of every finished hour of an event log; its spans are hours since the epoch.

    Per hour: its events, and the number of files that held them before and hold them now. The latest hour is
    still being written and stays as it is.
    """
    return eventlog.merge_finished(spark, log, LOGGED_EVENT).select(
        F.timestamp_millis(F.col("span") * HOUR_MS).alias("hour_start"), F.col("rows").alias("events"), "files_before",
        F.col("files").alias("files_after"))


# DuckDB statements of the same results over the tables registered as views under their names.
CLEAN_HISTORY_SQL = """
SELECT tag_name AS tag, timestamp_ms AS "timestamp", value, arrival_ts
FROM sensor_events
WHERE tag_name IS NOT NULL AND timestamp_ms IS NOT NULL AND value IS NOT NULL AND isfinite(value)
QUALIFY row_number() OVER (PARTITION BY tag_name, timestamp_ms ORDER BY arrival_ts DESC, value DESC) = 1"""

RANGE_CHECK_SQL = """
SELECT tag_name AS tag, timestamp_ms AS "timestamp", value, unit, range_low, range_high
FROM sensor_events JOIN tag_ranges USING (tag_name)
WHERE timestamp_ms IS NOT NULL AND value IS NOT NULL AND isfinite(value)
  AND ((NOT isnan(range_low) AND value < range_low) OR (NOT isnan(range_high) AND value > range_high))"""

TAG_COVERAGE_SQL = """
WITH r AS (
    SELECT tag_name AS tag, timestamp_ms AS t, timestamp_ms // 3600000 * 3600000 AS h FROM sensor_events
    WHERE tag_name IS NOT NULL AND timestamp_ms IS NOT NULL AND value IS NOT NULL AND isfinite(value)
),
g AS (SELECT tag, h, t, t - coalesce(lag(t) OVER (PARTITION BY tag, h ORDER BY t), h) AS gap FROM r),
c AS (SELECT tag, h, count(*) AS n, greatest(max(gap), h + 3600000 - max(t)) AS longest FROM g GROUP BY tag, h),
e AS (
    SELECT tag, h, coalesce(n, 0)::BIGINT AS n, coalesce(longest, 3600000)::BIGINT AS longest
    FROM (SELECT DISTINCT tag FROM r) CROSS JOIN (SELECT DISTINCT h FROM r) LEFT JOIN c USING (tag, h)
),
u AS (SELECT *, median(n) OVER (PARTITION BY tag) AS usual FROM e)
SELECT tag, make_timestamp(h * 1000) AS hour_start, n AS readings, usual::DOUBLE AS usual,
       CASE WHEN usual <> 0 THEN n / usual END AS coverage, longest AS longest_gap_ms
FROM u"""
