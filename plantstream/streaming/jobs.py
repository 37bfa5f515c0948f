"""Structured Streaming sources, sinks and jobs: topic ingest, stored readings, watermarked statistics.

Sources are either the Kafka topic itself (``kafka_records``) or a folder of
parquet files holding records of the same shape (``file_stream``), which is
how landed topic dumps and the event history are replayed. Every job writes
through a checkpoint, so a stopped job resumes where it stopped: sources
re-read only unfinished offsets, window state is restored, and the file sink
commits each micro-batch once.

The watermarked statistics are emitted in append mode: a window's row is written only
after the watermark has passed its end (by less than one window size), so it is final. Their finite replay ends
with :func:`close_replay`, which feeds one end-of-input marker through the
same checkpoint to close the windows still open.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantstream import settings
from plantstream.functions.timecols import micros, ts_from_micros
from plantstream.operators.readings import arrival_readings as timed_by_arrival
from plantstream.operators.readings import finite
from plantstream.operators.stats import STATS_COLUMNS, merge_partials
from plantstream.sources.messages import EVENT_COLUMNS, decode_frame, split_decoded

# Columns of a Kafka record as the Kafka source delivers them.
KAFKA_RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Allowed lateness of event-time windows over the history: covers readings hours late.
EVENT_LATENESS_MS = settings.EVENT_LATENESS_MS


# Event time of the end-of-input marker: far past any reading.
END_MARKER_MS = 253_402_300_799_000  # 9999-12-31 23:59:59 UTC


def _interval(ms: int) -> str:
    return f"{ms} milliseconds"


def end_marker(spark: SparkSession, schema: T.StructType, *, time_col: str,
               time_ms: int = END_MARKER_MS) -> DataFrame:
    """One row of ``schema`` with only ``time_col`` set, far past every window."""
    row = {f.name: None for f in schema.fields}
    df = spark.createDataFrame([row], schema)
    kind = schema[time_col].dataType
    t = F.timestamp_millis(F.lit(time_ms)) if isinstance(kind, T.TimestampType) else F.lit(time_ms).cast(kind)
    return df.withColumn(time_col, t)


# ---------------------------------------------------------------------------------------------
# Sources and sinks


def kafka_records(spark: SparkSession, topic: str = settings.SENSOR_TOPIC, *,
                  bootstrap: str = settings.KAFKA_BOOTSTRAP, **options: str) -> DataFrame:
    """Subscribe to one topic of a Kafka cluster; records come as ``KAFKA_RECORD_SCHEMA``."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap)
              .option("subscribe", topic).option("startingOffsets", "earliest"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def file_stream(spark: SparkSession, folder: str, schema: T.StructType | str, *,
                files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the parquet files landing in ``folder``, oldest first, ``files_per_trigger`` per batch."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(folder)


def message_text(records: DataFrame, topic: str = settings.SENSOR_TOPIC) -> DataFrame:
    """``(value)``: the message text of every record of ``topic``, the key dropped, nothing parsed."""
    return records.where(F.col("topic") == topic).select(F.col("value").cast("string").alias("value"))


def write_files(stream: DataFrame, output: str, checkpoint: str, *, partition_by: tuple[str, ...] = (),
                available_now: bool = True, name: str | None = None):
    """Start an append-mode parquet sink; its log makes every micro-batch land exactly once."""
    w = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint) \
        .option("path", output)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if available_now:
        w = w.trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    return w.start()


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def close_replay(spark: SparkSession, start, control: str, schema: T.StructType, time_col: str) -> None:
    """Close every open window of a finished replay.

    ``start(control)`` must restart the job on its checkpoint with ``control``
    as a second source folder; one end-of-input marker row (a time far past
    every window, nothing else) lands there, moves the watermark past all
    windows and is itself dropped as an unusable reading.
    """
    end_marker(spark, schema, time_col=time_col).coalesce(1).write.mode("append").parquet(control)
    run_to_end(start(control))


def with_control(stream: DataFrame, spark: SparkSession, control: str, schema: T.StructType) -> DataFrame:
    """``stream`` plus the rows landing in the job's ``control`` folder (made empty if missing)."""
    if not path_exists(spark, control):
        spark.createDataFrame([], schema).write.mode("append").parquet(control)
    return stream.unionByName(file_stream(spark, control, schema))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def job_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one job's checkpoint and outputs under the shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``; it must be set (to a
    shared file system on a cluster).
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a shared folder for the stream jobs")
    return os.path.join(base.removeprefix("file:"), f"{name}-{uuid.uuid4().hex}")


# ---------------------------------------------------------------------------------------------
# Readings and windowed aggregations on streams


def event_readings(events: DataFrame, *, lateness_ms: int, tag_col: str = "tag_name",
                   time_col: str = "timestamp_ms", value_col: str = "value") -> DataFrame:
    """``(tag, timestamp, ts, value)`` timed by event time, with a watermark ``lateness_ms`` behind.

    Unusable rows keep their time and get a null value instead of being
    filtered out: Spark pushes a filter that does not read the event time
    below the watermark, where it would also drop the end-of-input marker
    before the marker moves the watermark. The first aggregation ignores the
    null values and drops groups left without readings.
    """
    usable = F.col(tag_col).isNotNull() & finite(value_col)
    timed = events.where(F.col(time_col).isNotNull()).select(
        F.col(tag_col).alias("tag"),
        F.col(time_col).cast("bigint").alias("timestamp"),
        F.timestamp_millis(F.col(time_col)).alias("ts"),
        F.when(usable, F.col(value_col).cast("double")).alias("value"),
    )
    return timed.withWatermark("ts", _interval(lateness_ms))


def _bucket_partials(readings: DataFrame, slide_ms: int) -> DataFrame:
    """One partial per tag and slide bucket; rows with a null value count nowhere."""
    v = F.col("value")
    return readings.groupBy("tag", F.window("ts", _interval(slide_ms)).alias("window")).agg(
        F.count(v).alias("n"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("m2"),
        F.max(v).alias("max"), F.min(v).alias("min"),
    ).where(F.col("n") > 0)


def _bounds() -> list[Column]:
    return [F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")]


def windowed_stats(readings: DataFrame, *, size_ms: int = settings.STATS_WINDOW_MS,
                   slide_ms: int = settings.STATS_SLIDE_MS) -> DataFrame:
    """``(tag, window, count, mean, stdev, max, min)`` per tag and sliding window.

    Readings are reduced to one partial per tag and slide bucket. The partials meet once per stretch of one
    window size, together with those of the next stretch, and are merged there for every window that starts in
    it: state and shuffle hold each partial twice, however many windows it lies in.
    """
    size, slide, start = size_ms * 1000, slide_ms * 1000, micros("held.start")
    held = F.window(F.window_time("window"), _interval(2 * size_ms), _interval(size_ms)).alias("held")
    partial = F.struct(micros("window.start").alias("at"), "n", "mean", "m2", "max", "min")
    stretches = _bucket_partials(readings, slide_ms).groupBy("tag", held).agg(F.collect_list(partial).alias("partials"))

    def inside(one: Column, window: Column) -> Column:
        return (one["at"] >= window) & (one["at"] < window + F.lit(size))

    starts = F.filter(F.sequence(start, start + F.lit(size - slide), F.lit(slide)),
                      lambda window: F.exists("partials", lambda one: inside(one, window)))
    at = F.col("window_us")
    windows = stretches.select("tag", "partials", F.explode(starts).alias("window_us")).select(
        "tag", F.struct(ts_from_micros(at).alias("start"), ts_from_micros(at + F.lit(size)).alias("end")).alias("window"),
        F.filter("partials", lambda one: inside(one, at)).alias("parts"))
    return merge_partials(windows).select("tag", "window", *STATS_COLUMNS)


# ---------------------------------------------------------------------------------------------
# Jobs


def watermarked_stats(events: DataFrame, *, lateness_ms: int = EVENT_LATENESS_MS) -> DataFrame:
    """Windowed statistics of an event stream by event time; readings behind the watermark are dropped."""
    stats = windowed_stats(event_readings(events, lateness_ms=lateness_ms))
    return stats.select("tag", *_bounds(), *STATS_COLUMNS)


def ingest_batches(events_out: str, quarantine_out: str):
    """A ``foreachBatch`` writer of one micro-batch's valid events and quarantined records.

    Each batch writes to its own ``batch=<id>`` folders with overwrite, so a
    batch replayed after a failure replaces its earlier attempt instead of
    adding to it.
    """
    place = ("kafka_partition", "kafka_offset", "kafka_ts")

    def write(batch: DataFrame, batch_id: int) -> None:
        # Both outputs read the decoded records; only the invalid ones keep their text.
        rejected = ~F.col("_valid")
        decoded = decode_frame(batch, keep=place).select(
            *place, *EVENT_COLUMNS, rejected.alias("rejected"), F.when(rejected, F.col("_msg")).alias("message")).persist()
        try:
            decoded.where("not rejected").select(*EVENT_COLUMNS).write.mode("overwrite").parquet(f"{events_out}/batch={batch_id}")
            decoded.where("rejected").select(*place, F.col("message").alias("value")) \
                .write.mode("overwrite").parquet(f"{quarantine_out}/batch={batch_id}")
        finally:
            decoded.unpersist()
    return write


READING_SCHEMA = "tag string, timestamp bigint, ts timestamp, value double"


def topic_events(records: DataFrame, *, topic: str = settings.SENSOR_TOPIC) -> DataFrame:
    """The decoded events of the valid records of ``topic``, with their arrival time ``kafka_ts``."""
    text = records.where(F.col("topic") == topic).select(
        F.col("timestamp").alias("kafka_ts"), F.col("value").cast("string").alias("value"))
    return split_decoded(text, keep=("kafka_ts",))


def topic_readings(records: DataFrame, *, topic: str = settings.SENSOR_TOPIC) -> DataFrame:
    """The readings of the valid records of ``topic``, timed by arrival."""
    return timed_by_arrival(topic_events(records, topic=topic))


def store_batches(stream: DataFrame, folder: str, checkpoint: str, *, available_now: bool = True):
    """Start storing a stream, each micro-batch once.

    A batch replayed after a failure overwrites the folder of its earlier attempt.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w).start()


def start_ingest(records: DataFrame, events_out: str, quarantine_out: str, checkpoint: str, *,
                 topic: str = settings.SENSOR_TOPIC, available_now: bool = True):
    """Start the ingest job: valid events to ``events_out``, invalid records to ``quarantine_out``."""
    r = records.where(F.col("topic") == topic).select(
        F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"), F.col("value").cast("string").alias("value"),
    )
    w = r.writeStream.foreachBatch(ingest_batches(events_out, quarantine_out)) \
        .option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def preview(stream: DataFrame, rows: int = 5):
    """Print up to ``rows`` rows of every micro-batch to the console, for watching a stream."""
    return (stream.writeStream.format("console").option("numRows", rows).option("truncate", False)
            .outputMode("append").start())
