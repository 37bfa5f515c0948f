"""The live alarm list: when each tag leaves its physical range, and when it comes back.

A tag is outside at a timestamp if any of its readings there is, and an alarm is a longest run of successive
timestamps outside. Readings come late, so an alarm may still grow, split or join another one. Each
micro-batch adds its timestamps to a log by event time and finds the runs of only those spans of time that it
touched. :func:`alarm_list` joins the runs of all spans, so it shows alarms that still stand, at any time.

A micro-batch that is repeated after a failure replaces what it wrote, so no alarm is lost or repeated.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstream import settings
from plantstream.streaming import eventlog

SPAN_MS = 600_000
#: Micro-batches of a span that are read one by one at most, before they are merged.
UNMERGED = 8
SEEN = "tag string, raised_ms long, overshoot double"
RUNS = "tag string, raised_ms long, cleared_ms long, overshoot double"


def overshoot() -> Column:
    """How far ``value`` lies beyond the bound it crosses; null within the range. Null and NaN bounds limit nothing."""
    value = F.col("value")
    low, high = (F.nanvl(F.col(bound), F.lit(None).cast("double")) for bound in ("range_low", "range_high"))
    return F.greatest(F.when(value < low, low - value), F.when(value > high, value - high))


def _runs(rows: DataFrame, *by: str) -> DataFrame:
    """Join successive rows outside the range; of the rows within it, which have no overshoot, the first stays.

    All rows outside that are followed by the same row within are one run.
    """
    within = F.col("overshoot").isNull()
    later = Window.partitionBy(*by).orderBy(F.desc("raised_ms")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    back = F.coalesce("cleared_ms", F.min(F.when(within, F.col("raised_ms"))).over(later))
    return rows.withColumns({"within": within, "cleared_ms": F.when(~within, back)}).groupBy(*by, "within", "cleared_ms").agg(
        F.min("raised_ms").alias("raised_ms"), F.max("overshoot").alias("overshoot"))


def start_alarm_job(readings: DataFrame, ranges: DataFrame, folder: str, *, span_ms: int = SPAN_MS,
                    trigger: Mapping[str, object] | None = None):
    """Start watching a stream of readings; start it again on its ``folder`` to resume. Returns the query.

    ``ranges`` holds ``tag_name``, ``range_low`` and ``range_high``, one row per tag; other tags are not watched.
    """
    span = F.floor(F.col("raised_ms") / F.lit(span_ms)).cast("long")
    known = ranges.select(F.col("tag_name").alias("tag"), "range_low", "range_high")
    watched = readings.join(known, "tag").select("tag", F.col("timestamp").alias("raised_ms"), overshoot().alias("overshoot"))

    def run(batch: DataFrame, number: int) -> None:
        spark, seen = batch.sparkSession, f"{folder}/seen"
        batch = batch.persist()
        try:
            touched = batch.agg(F.collect_set(span).alias("spans")).first().spans
            eventlog.append(batch, seen, span, F.lit(number))
        finally:
            batch.unpersist()
        for one in touched:
            eventlog.merge(spark, seen, SEEN, one, before=number, most=UNMERGED)
        # One shuffle serves all that follows. Readings of one timestamp may have come in several micro-batches.
        rows = eventlog.read(spark, seen, SEEN, touched).withColumn("span", span).repartition("tag", "span")
        once = rows.groupBy("tag", "span", "raised_ms").agg(F.max("overshoot").alias("overshoot"))
        runs = _runs(once.withColumn("cleared_ms", F.lit(None).cast("long")), "tag", "span")
        eventlog.append(runs, f"{folder}/runs", F.col("span"), F.lit(number))

    return (watched.writeStream.foreachBatch(run).option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**(trigger or {"processingTime": f"{settings.TRIGGER_MS} milliseconds"})).start())


def alarm_list(spark: SparkSession, folder: str) -> DataFrame:
    """``(tag, raised_ms, cleared_ms, overshoot)``: every alarm so far; those that still stand are not cleared."""
    runs = _runs(eventlog.read_newest(spark, f"{folder}/runs", RUNS), "tag")
    return runs.where(~F.col("within")).select("tag", "raised_ms", "cleared_ms", "overshoot")
