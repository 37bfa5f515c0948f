"""The plant stream job on a live topic: sensor messages in, one message per output and closed window out.

Every micro-batch stores its readings and then publishes the windows that have closed, with the same
operators as the batch jobs. The topic is read without a rate limit, so each micro-batch takes every
partition to its newest offset: no slow or silent partition holds the others back, and a window is
complete once a micro-batch has started after its end. ``grace_ms`` allows for clocks that disagree.

A job's folder holds its checkpoint, ``readings``, a log by minute of arrival, and ``closed``, the time up to
which each micro-batch has published. Micro-batches read no more than the minutes of their windows, and the
small files of a minute are merged once it has passed, so their work doesn't grow with the time that the job
has run. A micro-batch that is repeated after a failure replaces what it stored and publishes the same
windows again, so consumers get each message at least once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream import settings
from plantstream.functions.timecols import micros
from plantstream.operators.readings import READING_COLUMNS
from plantstream.plans.outputs import closed_messages
from plantstream.streaming import eventlog
from plantstream.streaming.jobs import READING_SCHEMA, kafka_records, topic_readings

MINUTE_US = 60_000_000
STORED_SCHEMA = f"{READING_SCHEMA}, late boolean"
#: Micro-batches of a past minute that are read one by one at most, before they are merged.
UNMERGED = 8


def _stored(spark: SparkSession, folder: str, from_us: int, until_us: int) -> DataFrame:
    """The stored readings that arrived in ``[from_us, until_us)``; only their minutes are listed."""
    rows = eventlog.read(spark, f"{folder}/readings", STORED_SCHEMA, _minutes(from_us, until_us))
    return rows.where((micros("ts") >= from_us) & (micros("ts") < until_us)).select(*READING_COLUMNS)


def _minutes(from_us: int, until_us: int) -> range:
    """The minutes that begin before ``until_us`` and end after ``from_us``."""
    return range(from_us // MINUTE_US, -(-until_us // MINUTE_US))


def late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings that came after a window holding them may have been published.

    They count in the windows that were still open. Batch outputs over the same time correct the others.
    """
    return eventlog.read(spark, f"{folder}/readings", STORED_SCHEMA).where("late").select(*READING_COLUMNS)


def start_window_job(readings: DataFrame, folder: str, publish: Callable[[DataFrame, int], None], *,
                     outputs: tuple[str, ...] = settings.LIVE_OUTPUTS, per_tag: bool = False,
                     grace_ms: int = settings.GRACE_MS, trigger: Mapping[str, object] | None = None,
                     clock: Column | None = None, **durations: int):
    """Start storing a stream of readings and publishing its windows as they close; returns the query.

    ``publish`` gets each micro-batch's messages and its number. ``clock`` tells how far the source has
    been read: by default the time at which the micro-batch started; when records are replayed, a time
    of their own. Windows close with the first readings that arrive after their end.
    """
    longest_us = 1000 * max(durations.get("series_size_ms", settings.SERIES_WINDOW_MS),
                            durations.get("stats_size_ms", settings.STATS_WINDOW_MS))

    def run(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        before = spark.read.parquet(f"{folder}/closed/batch={number - 1}").first() if number else None
        closed = before["until_us"] if before else None
        batch = batch.persist()
        try:
            clock_us, first_us = batch.agg(F.max(micros("clock")), F.min(micros("ts"))).first()
            late = F.lit(False) if closed is None else micros("ts") < closed
            eventlog.append(batch.select(*READING_COLUMNS, late.alias("late")), f"{folder}/readings",
                            F.floor(micros("ts") / MINUTE_US), F.lit(number))
        finally:
            batch.unpersist()
        until = closed
        if clock_us is not None:
            until = max(clock_us - 1000 * grace_ms, closed or 0)
            after = min(first_us, until) if closed is None else closed
            if after < until:
                # Whole minutes, so that no slide or baseline batch is cut.
                since = (after - longest_us) // MINUTE_US * MINUTE_US
                for minute in _minutes(since, after // MINUTE_US * MINUTE_US):
                    eventlog.merge(spark, f"{folder}/readings", STORED_SCHEMA, minute, before=number, most=UNMERGED)
                held = _stored(spark, folder, since, until)
                publish(closed_messages(held, outputs, after, until, per_tag=per_tag, **durations), number)
        spark.createDataFrame([(until,)], "until_us bigint").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/closed/batch={number}")

    timed = readings.withColumn("clock", F.current_timestamp() if clock is None else clock)
    return (timed.writeStream.foreachBatch(run).option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**(trigger or {"processingTime": f"{settings.TRIGGER_MS} milliseconds"})).start())


def start_live_job(spark: SparkSession, folder: str, *, bootstrap: str = settings.KAFKA_BOOTSTRAP,
                   topic: str = settings.SENSOR_TOPIC, source_options: Mapping[str, str] | None = None,
                   producer_options: Mapping[str, str] | None = None, **settings_of_job):
    """The plant stream job between the topics of a Kafka cluster; start it again on its folder to resume.

    ``source_options`` and ``producer_options`` go to Spark's Kafka source and sink, such as
    ``groupIdPrefix`` or ``kafka.security.protocol``. The other arguments are those of
    :func:`start_window_job`.
    """
    source = dict(source_options or {})
    if limits := {"maxOffsetsPerTrigger", "minOffsetsPerTrigger"} & source.keys():
        raise ValueError(f"windows close too early under a rate limit: {sorted(limits)}")
    producer = {"kafka.bootstrap.servers": bootstrap, "kafka.acks": settings.KAFKA_ACKS, **(producer_options or {})}

    def publish(messages: DataFrame, number: int) -> None:
        messages.select("topic", "value").write.format("kafka").options(**producer).save()

    records = kafka_records(spark, topic, bootstrap=bootstrap, **source)
    return start_window_job(topic_readings(records, topic=topic), folder, publish, **settings_of_job)
