"""Tables about the plant's tags, from the event history: their register, hourly averages and late arrivals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstream import settings
from plantstream.functions.timecols import floor_to, micros
from plantstream.operators.readings import keyed_readings
from plantstream.plans.history import EVENTS_TABLE
from plantstream.plans.upkeep import HOUR_MS, clean_history_job
from plantstream.sources.tables import read_table
from plantstream.streaming.jobs import job_folder

ATTRIBUTES = ("measurement_type", "tag_id", "tag_type", "train", "process_block")


def late_tags(spark: SparkSession, root: str, *, size_ms: int = settings.STATS_WINDOW_MS,
              slide_ms: int = settings.STATS_SLIDE_MS) -> DataFrame:
    """Per tag and hour, the share of readings that arrive after their last window has ended.

    A gateway that buffers shows up with a high share; hours without late readings have 0.
    """
    readings = keyed_readings(read_table(spark, root, EVENTS_TABLE), keep=("arrival_ts",))
    end = floor_to(F.col("timestamp"), slide_ms) + F.lit(size_ms)
    return readings.groupBy("tag", F.timestamp_millis(floor_to(F.col("timestamp"), HOUR_MS)).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(micros("arrival_ts") >= end * 1000).alias("late"),
    ).withColumn("late_share", F.col("late") / F.col("readings"))


def tag_master_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """One entry per tag, however its name was spelled, with its most frequent name and attributes.

    Names are the same that differ only by case and by blanks or tabs around them. Of equally frequent
    texts the first by code points counts. ``output`` gets the entries as ``register`` and ``names``, which maps
    every stored name to its tag; without it they go to a new job folder.
    """
    output = output or job_folder(spark, "tag-master")
    stored = read_table(spark, root, EVENTS_TABLE).where("tag_name is not null")
    name = F.trim("tag_name", F.lit(" \t"))
    rows = stored.groupBy("tag_name", *ATTRIBUTES).count().withColumns({"key": F.lower(name), "tag": name})
    kinds = ("tag_name", "tag", *ATTRIBUTES)
    texts = rows.select("key", "count", F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("text")) for kind in kinds])))
    texts = texts.where("text is not null").groupBy("key", "kind", "text").agg(F.sum("count").alias("n"))

    def usual(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct(-F.col("n"), "text")))["text"].alias(kind)

    own = F.col("kind") == "tag_name"
    register = texts.groupBy("key").agg(
        usual("tag"), F.count_if(own).alias("spellings"), F.sum(F.when(own, F.col("n"))).alias("events"), *map(usual, ATTRIBUTES))
    register.write.mode("overwrite").parquet(f"{output}/register")
    register = spark.read.parquet(f"{output}/register")
    names = rows.select("tag_name", "key").distinct().join(register, "key").select("tag_name", "tag")
    names.write.mode("overwrite").parquet(f"{output}/names")
    return register.drop("key")


def hourly_averages(readings: DataFrame) -> DataFrame:
    """Per tag and hour, its values weighted by how long each held; ``readings`` has one per tag and time.

    A value holds until the tag's next reading, in hours without a reading of the tag too. Hours without
    a reading of any tag are left out. Each hour is summed up by itself before values are carried on, so a busy
    tag is spread over its hours.
    """
    hour, length = floor_to(F.col("timestamp"), HOUR_MS), F.lit(HOUR_MS)
    timed = readings.select("tag", "timestamp", "value", hour.alias("hour"))
    following = F.lead("timestamp").over(Window.partitionBy("tag", "hour").orderBy("timestamp"))
    held = timed.withColumn("share", (F.coalesce(following, F.col("hour") + length) - F.col("timestamp")) / length)
    own = held.groupBy("tag", "hour").agg(
        F.min("timestamp").alias("first"), F.sum(F.col("value") * F.col("share")).alias("area"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.max_by("value", "timestamp").alias("last"))
    in_order = Window.partitionBy("tag").orderBy("hour")
    own = own.withColumns({"before": F.lag("last").over(in_order), "next": F.lead("hour").over(in_order)})
    # The value from the hours before holds until the hour's first reading.
    ahead = (F.col("first") - F.col("hour")) / length
    carried = F.when(ahead > 0, F.col("before"))
    held_ms = F.when(F.col("before").isNull(), F.col("hour") + length - F.col("first")).otherwise(length)
    whole = F.struct(
        F.col("hour"), held_ms.alias("held_ms"),
        ((F.col("area") + F.coalesce(carried * ahead, F.lit(0.0))) / (held_ms / length)).alias("mean"),
        F.least("min", carried).alias("min"), F.greatest("max", carried).alias("max"), F.col("last"))
    # One row holds all hours with readings.
    hours = timed.agg(F.collect_set("hour").alias("hours"))
    silent = F.filter("hours", lambda h: (h > F.col("hour")) & (h < F.coalesce("next", F.lit(1 << 62))))
    last = F.col("last")
    still = F.transform(silent, lambda h: F.struct(
        h.alias("hour"), length.cast("long").alias("held_ms"), last.alias("mean"), last.alias("min"), last.alias("max"), last.alias("last")))
    return own.crossJoin(F.broadcast(hours)).select("tag", F.inline(F.concat(F.array(whole), still))).select(
        "tag", F.timestamp_millis("hour").alias("hour_start"), "held_ms", "mean", "min", "max", "last")


def hourly_averages_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The hourly averages of the cleaned history, written to ``output`` or a new job folder and read back."""
    output = output or job_folder(spark, "hourly-averages")
    hourly_averages(clean_history_job(spark, root)).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


# DuckDB statements of the same results over the tables registered as views under their names.
LATE_TAGS_SQL = """
SELECT tag_name AS tag, make_timestamp(timestamp_ms // 3600000 * 3600000000) AS hour_start, count(*) AS readings,
       count(*) FILTER (WHERE epoch_us(arrival_ts) >= (timestamp_ms // 2000 * 2000 + 120000) * 1000) AS late, late / readings AS late_share
FROM sensor_events
WHERE tag_name IS NOT NULL AND timestamp_ms IS NOT NULL AND value IS NOT NULL AND isfinite(value)
GROUP BY ALL"""

TAG_MASTER_SQL = """
WITH e AS (
    SELECT trim(tag_name, ' ' || chr(9)) AS tag, lower(trim(tag_name, ' ' || chr(9))) AS k, tag_name, measurement_type, tag_id, tag_type,
           train, process_block
    FROM sensor_events WHERE tag_name IS NOT NULL
),
f AS (SELECT k, kind, text, count(*) AS n
      FROM e UNPIVOT (text FOR kind IN (tag, measurement_type, tag_id, tag_type, train, process_block)) GROUP BY ALL),
m AS (SELECT k, kind, first(text ORDER BY n DESC, text) AS top FROM f GROUP BY ALL),
s AS (SELECT k, count(DISTINCT tag_name) AS spellings, count(*) AS events FROM e GROUP BY k)
SELECT max(top) FILTER (WHERE kind = 'tag') AS tag, any_value(spellings) AS spellings, any_value(events) AS events,
       max(top) FILTER (WHERE kind = 'measurement_type') AS measurement_type, max(top) FILTER (WHERE kind = 'tag_id') AS tag_id,
       max(top) FILTER (WHERE kind = 'tag_type') AS tag_type, max(top) FILTER (WHERE kind = 'train') AS train,
       max(top) FILTER (WHERE kind = 'process_block') AS process_block
FROM m JOIN s USING (k) GROUP BY k"""

HOURLY_AVERAGES_SQL = """
WITH r AS (
    SELECT tag_name AS tag, timestamp_ms AS t, value FROM sensor_events
    WHERE tag_name IS NOT NULL AND timestamp_ms IS NOT NULL AND value IS NOT NULL AND isfinite(value)
    QUALIFY row_number() OVER (PARTITION BY tag_name, timestamp_ms ORDER BY arrival_ts DESC, value DESC) = 1
),
h AS (SELECT DISTINCT t // 3600000 * 3600000 AS h FROM r),
v AS (SELECT *, coalesce(lead(t) OVER (PARTITION BY tag ORDER BY t), 9223372036854775807) AS until FROM r),
p AS (SELECT tag, h, t, value, least(until, h + 3600000) - greatest(t, h) AS held FROM v JOIN h ON t < h + 3600000 AND until > h)
SELECT tag, make_timestamp(h * 1000) AS hour_start, sum(held)::BIGINT AS held_ms, sum(value * held) / sum(held) AS mean,
       min(value) AS min, max(value) AS max, arg_max(value, t) AS last
FROM p GROUP BY tag, h"""
