"""Mergeable summary statistics: count, mean, population stdev, max and min.

Spark plans these aggregates as a map-side partial step and a final merge
around one shuffle, so a hot tag never lands whole in one task.

Sliding windows reuse work: readings are first reduced to one partial per tag
and slide bucket, and each window merges two running partials of them, however
many slides it spans (``plantstream.operators.sliding``). Partials are merged
with the parallel (Chan et al.) update, which stays accurate when the spread is
small against the mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantstream import settings
from plantstream.functions.timecols import floor_to, micros, ts_from_micros
from plantstream.operators.sliding import PARTIAL_COLUMNS, merged_statistics, merged_windows, running_partials

STATS_COLUMNS = ("count", "mean", "stdev", "max", "min")


def stats_aggregates(value: str = "value") -> list[Column]:
    """Aggregate expressions of the five statistics over ``value``."""
    v = F.col(value)
    return [
        F.count(v).alias("count"),
        F.avg(v).alias("mean"),
        F.stddev_pop(v).alias("stdev"),
        F.max(v).alias("max"),
        F.min(v).alias("min"),
    ]


def _constant_zero(df: DataFrame) -> DataFrame:
    # A group of equal values has no spread, whatever rounding the merge left.
    return df.withColumn("stdev", F.when(F.col("max") == F.col("min"), F.lit(0.0)).otherwise(F.col("stdev")))


def tag_statistics(readings: DataFrame) -> DataFrame:
    """Statistics of each tag over all its readings."""
    return _constant_zero(readings.groupBy("tag").agg(*stats_aggregates()))


def batch_baseline(readings: DataFrame, *, batch_ms: int = settings.BATCH_MS) -> DataFrame:
    """Statistics per tag and tumbling batch ``[b, b + batch)``, ``b`` a multiple of the batch."""
    bucket = floor_to(micros("ts"), batch_ms * 1000)
    return _constant_zero(
        readings.groupBy("tag", ts_from_micros(bucket).alias("batch_start")).agg(*stats_aggregates())
    )


def partial_aggregates(value: str = "value") -> list[Column]:
    """Aggregate expressions of a mergeable partial: count, mean, squared deviations, max and min."""
    v = F.col(value)
    return [F.count(v).alias("n"), F.avg(v).alias("mean"), (F.var_pop(v) * F.count(v)).alias("m2"),
            F.max(v).alias("max"), F.min(v).alias("min")]


def bucket_partials(readings: DataFrame, bucket_ms: int) -> DataFrame:
    """One partial ``(n, mean, m2, max, min)`` per tag and bucket (``bucket_us`` in µs)."""
    return readings.groupBy("tag", floor_to(micros("ts"), bucket_ms * 1000).alias("bucket_us")).agg(*partial_aggregates())


def merge_partials(df: DataFrame, parts: str = "parts") -> DataFrame:
    """Replace an array of partials by the merged five statistics.

    The mean is materialised in its own projection before the second pass so
    that the lambda reads it as a column instead of recomputing it per element.
    """
    p = F.col(parts)
    out = (
        df
        .withColumn("count", F.aggregate(p, F.lit(0).cast("bigint"), lambda acc, x: acc + x["n"]))
        .withColumn("mean", F.aggregate(p, F.lit(0.0), lambda acc, x: acc + x["n"] * x["mean"]) / F.col("count"))
        .withColumn("max", F.array_max(F.transform(p, lambda x: x["max"])))
        .withColumn("min", F.array_min(F.transform(p, lambda x: x["min"])))
    )
    m2 = F.aggregate(
        p, F.lit(0.0),
        lambda acc, x: acc + x["m2"] + x["n"] * (x["mean"] - F.col("mean")) * (x["mean"] - F.col("mean")),
    )
    out = out.withColumn("stdev", F.sqrt(F.greatest(m2, F.lit(0.0)) / F.col("count"))).drop(parts)
    return _constant_zero(out)


def window_stats(readings: DataFrame, *, size_ms: int, slide_ms: int) -> DataFrame:
    """The five statistics per ``tag`` and ``window_us``, with the stretch ``stretch_us`` that the window starts in."""
    return merged_statistics(merged_windows(
        bucket_partials(readings, slide_ms), size_ms, slide_ms, running_partials, PARTIAL_COLUMNS))


def with_window_bounds(df: DataFrame, size_ms: int, us_col: str = "window_us") -> DataFrame:
    return (
        df.withColumn("window_start", ts_from_micros(F.col(us_col)))
        .withColumn("window_end", ts_from_micros(F.col(us_col) + F.lit(size_ms * 1000)))
    )


def summary_stats(readings: DataFrame, *, size_ms: int = settings.STATS_WINDOW_MS,
                  slide_ms: int = settings.STATS_SLIDE_MS) -> DataFrame:
    """Statistics per tag and sliding window ``[s, s + size)``, one row per window holding readings."""
    return with_window_bounds(window_stats(readings, size_ms=size_ms, slide_ms=slide_ms), size_ms).select("tag", "window_start", "window_end", *STATS_COLUMNS)
