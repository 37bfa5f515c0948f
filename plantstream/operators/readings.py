"""Keyed readings: the common ``(tag, timestamp, ts, value)`` input of the analytics.

``timestamp`` is the event's own epoch-millisecond time and travels as payload;
``ts`` is the instant the windows and batches follow: the event time for the
history, or the broker's arrival time for the live stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

READING_COLUMNS = ("tag", "timestamp", "ts", "value")


def finite(col: str | F.Column) -> F.Column:
    """True for a value that is neither null, NaN nor infinite (NaN sorts above +inf in Spark)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.abs(c) < F.lit(float("inf")))


def keyed_readings(events: DataFrame, *, tag_col: str = "tag_name",
                   time_col: str = "timestamp_ms", value_col: str = "value",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Narrow an event history to usable readings, timed by event time.

    Drops rows without a tag or time and rows whose value is null, NaN or
    infinite; everything else, exact repeats included, is kept. Tags are kept
    exactly as stored. Only the three source columns (and ``keep``) are read
    from the scan.
    """
    return (
        events
        .where(F.col(tag_col).isNotNull() & F.col(time_col).isNotNull() & finite(value_col))
        .select(
            F.col(tag_col).alias("tag"),
            F.col(time_col).cast("bigint").alias("timestamp"),
            F.timestamp_millis(F.col(time_col)).alias("ts"),
            F.col(value_col).cast("double").alias("value"),
            *keep,
        )
    )


def arrival_readings(decoded: DataFrame, *, arrival_col: str = "kafka_ts") -> DataFrame:
    """Readings of decoded messages, timed by the broker's arrival time.

    The event timestamp stays as payload; repeats each count. A number too large for a
    double is read as infinite and gives no reading, as in the history.
    """
    return decoded.where(finite("value")).select(
        F.col("tag_name").alias("tag"),
        F.col("timestamp"),
        F.col(arrival_col).cast("timestamp").alias("ts"),
        F.col("value"),
    )
