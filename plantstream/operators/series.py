"""Windowed series, and min-max or z-score scaling within each window.

Windows are ``[s, s + size)`` for every multiple ``s`` of the slide (60 s by
1 s by default); a reading lies in ``size / slide`` windows and is scaled
afresh in each.

Series arrays are sorted once per stretch of one window size, with the points of
the next one; each window picks its own from them. The per-point outputs never build a window's
array: the statistics of a stretch's windows meet the readings in one
equi-join, which produces each ``(reading, window)`` row where the reading
already is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantstream import settings
from plantstream.functions.timecols import check_window, floor_to, micros
from plantstream.operators.sliding import stretches
from plantstream.operators.stats import STATS_COLUMNS, window_stats, with_window_bounds


def _dealt(readings: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """Every reading once for each stretch whose windows may hold it, ``us`` being its time."""
    check_window(size_ms, slide_ms)
    us = F.col("us")
    timed = readings.select("tag", "timestamp", "value", micros("ts").alias("us"))
    return timed.withColumn("stretch_us", F.explode(stretches(floor_to(us, slide_ms * 1000), size_ms, slide_ms)))


def _tasks(readings: DataFrame) -> int:
    """Rows multiply behind a shuffle; a given number of tasks keeps adaptive execution from merging its small partitions."""
    return int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ordered_points() -> Column:
    return F.sort_array(F.collect_list(F.when(F.col("tag").isNotNull(), F.struct("timestamp", "value", "us"))))


def _within(points: Column, window: Column, size_ms: int) -> Column:
    return F.filter(points, lambda p: (p["us"] >= window) & (p["us"] < window + F.lit(size_ms * 1000)))


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _described(points: Column) -> Column:
    """Count, mean, population stdev, max and min of an array of points."""
    values = points["value"]
    first = F.struct(
        F.size(values).cast("bigint").alias("count"), F.array_max(values).alias("max"), F.array_min(values).alias("min"),
        (F.aggregate(values, F.lit(0.0), lambda sofar, v: sofar + v) / F.size(values)).alias("mean"))

    def with_stdev(one: Column) -> Column:
        squares = F.aggregate(values, F.lit(0.0), lambda sofar, v: sofar + (v - one["mean"]) * (v - one["mean"]))
        stdev = F.when(one["max"] == one["min"], F.lit(0.0)).otherwise(F.sqrt(squares / one["count"]))
        return F.struct(*[(stdev if name == "stdev" else one[name]).alias(name) for name in STATS_COLUMNS])
    return _bound(first, with_stdev)


def windowed_series(readings: DataFrame, *, size_ms: int = settings.SERIES_WINDOW_MS,
                    slide_ms: int = settings.SERIES_SLIDE_MS, with_stats: bool = False) -> DataFrame:
    """Per tag and window, ``values``: every point once, ordered by timestamp then value.

    With ``with_stats`` the rows also carry the window's count, mean, stdev, max and min.
    """
    held = _dealt(readings, size_ms, slide_ms).repartition(_tasks(readings), "tag", "stretch_us").groupBy(
        "tag", "stretch_us").agg(_ordered_points().alias("held"))
    size, slide, stretch = size_ms * 1000, slide_ms * 1000, F.col("stretch_us")
    starts = F.filter(F.sequence(stretch, stretch + F.lit(size - slide), F.lit(slide)), lambda start: F.exists(
        "held", lambda p: (p["us"] >= start) & (p["us"] < start + F.lit(size))))
    windows = held.withColumn("window_us", F.explode(starts)).select(
        "tag", "window_us", _within(F.col("held"), F.col("window_us"), size_ms).alias("points"))
    columns = ["tag", "window_start", "window_end", scale_series_values(F.col("points"), "raw").alias("values")]
    if with_stats:
        windows, columns = windows.withColumn("stats", _described(F.col("points"))), [*columns, "stats.*"]
    return with_window_bounds(windows, size_ms).select(*columns)


def gathered_series(readings: DataFrame, kind: str, *, size_ms: int = settings.SERIES_WINDOW_MS,
                    slide_ms: int = settings.SERIES_SLIDE_MS, span: DataFrame | None = None) -> DataFrame:
    """``(window_us, series)``: every tag's scaled points of one window, tags in the order of their UTF-8 bytes.

    There is a row for every window from the first to the last one that holds a reading, or from ``lo`` to
    ``hi`` of ``span`` (window starts in microseconds); ``series`` may be empty. The readings of a stretch
    meet before they are dealt to its windows, so the shuffle holds each of them twice and not once a window.
    """
    size, slide, stretch = size_ms * 1000, slide_ms * 1000, F.col("stretch_us")
    if span is None:
        times = readings.agg(F.min(micros("ts")).alias("first"), F.max(micros("ts")).alias("last")).where("first is not null")
        span = times.select((floor_to(F.col("first"), slide) - F.lit(size - slide)).alias("lo"), floor_to(F.col("last"), slide).alias("hi"))
    # Each stretch of the span has one row without a tag, which brings the span's bounds.
    marks = span.select("lo", "hi", F.explode(F.sequence(floor_to(F.col("lo"), size), floor_to(F.col("hi"), size), F.lit(size))).alias("stretch_us"))
    dealt = _dealt(readings, size_ms, slide_ms).unionByName(marks, allowMissingColumns=True).repartition(_tasks(readings), "stretch_us")
    tags = dealt.groupBy("stretch_us", "tag").agg(_ordered_points().alias("points"), F.max("lo").alias("lo"), F.max("hi").alias("hi"))
    held = tags.groupBy("stretch_us").agg(
        F.sort_array(F.collect_list(F.when(F.col("tag").isNotNull(), F.struct("tag", "points")))).alias("held"),
        F.max("lo").alias("lo"), F.max("hi").alias("hi")).where("lo is not null")
    starts = F.sequence(F.greatest(stretch, F.col("lo")), F.least(stretch + F.lit(size - slide), F.col("hi")), F.lit(slide))
    window = F.col("window_us")

    def scaled(one: Column) -> Column:
        def series(stats: Column | None = None) -> Column:
            return F.struct(one["tag"].alias("tag"), scale_series_values(one["points"], kind, stats).alias("values"))
        return series() if kind == "raw" else _bound(_described(one["points"]), series)

    inside = F.transform("held", lambda one: F.struct(one["tag"].alias("tag"), _within(one["points"], window, size_ms).alias("points")))
    return held.select("held", F.explode(starts).alias("window_us")).select(
        "window_us", F.transform(F.filter(inside, lambda one: F.size(one["points"]) > 0), scaled).alias("series"))


def _points_in_windows(readings: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """Every reading once for each window that holds it, with the window's statistics."""
    window = F.struct("window_us", "mean", "stdev", "max", "min")
    stats = window_stats(readings, size_ms=size_ms, slide_ms=slide_ms).groupBy("tag", "stretch_us").agg(
        F.collect_list(window).alias("windows"))
    bucket = F.col("bucket_us")
    dealt = readings.select("tag", "timestamp", "value", floor_to(micros("ts"), slide_ms * 1000).alias("bucket_us")).withColumn(
        "stretch_us", F.explode(stretches(bucket, size_ms, slide_ms)))
    holding = F.filter("windows", lambda one: (one["window_us"] <= bucket) & (bucket < one["window_us"] + F.lit(size_ms * 1000)))
    joined = dealt.join(stats, ["tag", "stretch_us"]).select("tag", "timestamp", "value", F.inline(holding))
    return with_window_bounds(joined, size_ms)


def normalized_series(readings: DataFrame, *, size_ms: int = settings.SERIES_WINDOW_MS,
                      slide_ms: int = settings.SERIES_SLIDE_MS) -> DataFrame:
    """One row per reading and window: ``(value - min) / (max - min)``, 1.0 for a zero range."""
    j = _points_in_windows(readings, size_ms, slide_ms)
    rng = F.col("max") - F.col("min")
    scaled = F.when(rng == 0, F.lit(1.0)).otherwise(F.try_divide(F.col("value") - F.col("min"), rng))
    return j.select("tag", "window_start", "window_end", "timestamp", "value", scaled.alias("normalized"))


def standardized_series(readings: DataFrame, *, size_ms: int = settings.SERIES_WINDOW_MS,
                        slide_ms: int = settings.SERIES_SLIDE_MS) -> DataFrame:
    """One row per reading and window: ``(value - mean) / sd`` (population sd), 0.0 when constant."""
    j = _points_in_windows(readings, size_ms, slide_ms)
    z = F.when(F.col("max") == F.col("min"), F.lit(0.0)).otherwise(
        F.try_divide(F.col("value") - F.col("mean"), F.col("stdev"))
    )
    return j.select("tag", "window_start", "window_end", "timestamp", "value", z.alias("standardized"))


def scale_series_values(points: Column, kind: str, stats: Column | None = None) -> Column:
    """An array of points as ``kind`` scales them; ``stats`` has the mean, stdev, max and min of its window."""
    if kind == "raw":
        def scaled(v: Column) -> Column:
            return v
    elif kind == "normalized":
        def scaled(v: Column) -> Column:
            rng = stats["max"] - stats["min"]
            return F.when(rng == 0, F.lit(1.0)).otherwise(F.try_divide(v - stats["min"], rng))
    elif kind == "standardized":
        def scaled(v: Column) -> Column:
            return F.when(stats["max"] == stats["min"], F.lit(0.0)).otherwise(F.try_divide(v - stats["mean"], stats["stdev"]))
    else:
        raise ValueError(f"unknown series kind {kind!r}")
    return F.transform(points, lambda p: F.struct(p["timestamp"].alias("timestamp"), scaled(p["value"]).alias("value")))
