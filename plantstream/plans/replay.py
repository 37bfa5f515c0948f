"""Sending the event history to the sensor topic again, to test stream jobs on real data or refill the topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream import settings
from plantstream.operators.readings import finite
from plantstream.plans.history import EVENTS_TABLE
from plantstream.sources.messages import EVENT_FIELDS
from plantstream.sources.tables import read_table
from plantstream.streaming.jobs import job_folder

# The history names its event time by unit.
_STORED = {out: "timestamp_ms" if out == "timestamp" else out for _, out, _ in EVENT_FIELDS}


def is_complete() -> Column:
    """True for a history row that has all eight fields of an event and a finite value."""
    complete = finite("value")
    for column in _STORED.values():
        complete = complete & F.col(column).isNotNull()
    return complete


def event_messages(events: DataFrame, topic: str = settings.SENSOR_TOPIC) -> DataFrame:
    """``(topic, msg_key, value, arrival_ts)``: one message for each complete event, repeated ones too.

    Decoding a message gives the event's eight fields back, the value as the same double.
    """
    text = F.to_json(F.struct(*[F.col(_STORED[out]).alias(key) for key, out, _ in EVENT_FIELDS]))
    # Decimal numbers have no negative zero, numbers with an exponent do. Quotes within strings are escaped, so this is the field.
    text = F.replace(text, F.lit('"value":-0.0}'), F.lit('"value":-0E0}'))
    return events.where(is_complete()).select(
        F.lit(topic).alias("topic"), F.col("tag_name").alias("msg_key"), text.alias("value"), "arrival_ts")


def in_sending_order(messages: DataFrame) -> DataFrame:
    """Each tag's messages in one task, by arrival: a task sends its rows in order, and a key has one topic partition."""
    return messages.repartition("msg_key").sortWithinPartitions("arrival_ts")


def _set_aside(events: DataFrame, output: str) -> None:
    events.where(~is_complete()).write.parquet(output)


def send_history(spark: SparkSession, root: str, set_aside: str, *, topic: str = settings.SENSOR_TOPIC,
                 bootstrap: str = settings.KAFKA_BOOTSTRAP, **producer_options: str) -> None:
    """Publish the history to ``topic``, acknowledged by all replicas; incomplete rows go to the new folder ``set_aside``.

    A task that is repeated after a failure sends its messages again from its first one.
    """
    events = read_table(spark, root, EVENTS_TABLE)
    _set_aside(events, set_aside)
    options = {"kafka.bootstrap.servers": bootstrap, "kafka.acks": settings.KAFKA_ACKS, **producer_options}
    in_sending_order(event_messages(events, topic)).select("topic", F.col("msg_key").alias("key"), "value") \
        .write.format("kafka").options(**options).save()


def history_replay_job(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The messages of the history as files, each tag's in one file in sending order, for topics that are filled from files.

    ``output`` must not exist yet; it gets the folders ``messages`` and ``set_aside``, the rows that make no
    complete event, unchanged. Without it they go to a new job folder. Returns the messages as written.
    """
    output = output or job_folder(spark, "history-replay")
    events = read_table(spark, root, EVENTS_TABLE)
    _set_aside(events, f"{output}/set_aside")
    in_sending_order(event_messages(events)).write.parquet(f"{output}/messages")
    return spark.read.parquet(f"{output}/messages")
