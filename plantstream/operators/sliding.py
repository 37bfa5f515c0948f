"""Sliding windows merged from two running aggregates, however many slides a window spans.

Time is cut into stretches of one window size. A window that starts within a stretch is the end of that
stretch and the start of the next, so it needs two values only: what has run up backwards from the end of
its own stretch to the window's start, and what has run up forwards in the next one to the window's end.

Each tag's slide buckets are shuffled once, in two copies: to the stretch they lie in and to the one
before. Running aggregates, windows and their merge all stay where the buckets arrive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantstream.functions.timecols import check_window, floor_to

#: Columns of a running partial of summary statistics.
PARTIAL_COLUMNS = ("n", "total", "m2", "max", "min")


def stretches(bucket: Column, size_ms: int, slide_ms: int) -> Column:
    """The starts of the stretches whose windows may hold a bucket: its own and mostly the one before."""
    size, slide = size_ms * 1000, slide_ms * 1000
    own = floor_to(bucket, size)
    # All windows that hold a stretch's last bucket start within the stretch.
    return F.when(bucket - own == size - slide, F.array(own)).otherwise(F.array(own, own - size))


def _dealt(buckets: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """Both copies of every bucket at their stretch; ``early`` ones lie in the stretch itself."""
    # Rows multiply behind this shuffle. A given number keeps adaptive execution from merging its small partitions.
    tasks = int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = buckets.withColumn("stretch_us", F.explode(stretches(F.col("bucket_us"), size_ms, slide_ms)))
    return dealt.repartition(tasks, "tag", "stretch_us").withColumn(
        "early", F.col("bucket_us") < F.col("stretch_us") + F.lit(size_ms * 1000))


def _running() -> tuple[Window, Window]:
    """Buckets of one stretch from its far end: late ones forwards, early ones backwards; with and without a frame."""
    away = F.when(F.col("early"), -F.col("bucket_us")).otherwise(F.col("bucket_us"))
    order = Window.partitionBy("tag", "stretch_us", "early").orderBy(away)
    return order, order.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def running_sums(dealt: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``columns`` by their running sums."""
    _, so_far = _running()
    return dealt.withColumns({name: F.sum(name).over(so_far) for name in columns})


def running_partials(dealt: DataFrame) -> DataFrame:
    """Replace each bucket's ``n, mean, m2, max, min`` by those of all buckets so far, the mean as ``total``.

    Squared deviations only ever add up (the parallel update of Chan et al.), so a small spread around a
    large mean stays exact.
    """
    _, so_far = _running()
    run = dealt.withColumns({
        "own": F.col("n"), "own_mean": F.col("mean"), "n": F.sum("n").over(so_far),
        "total": F.sum(F.col("n") * F.col("mean")).over(so_far),
        "max": F.max("max").over(so_far), "min": F.min("min").over(so_far),
    })
    # A bucket's distance to the mean before it, told by its distance to the mean that includes it.
    apart = F.col("own_mean") - F.col("total") / F.col("n")
    between = F.when(F.col("n") == F.col("own"), F.lit(0.0)).otherwise(
        F.col("own") * F.col("n") / (F.col("n") - F.col("own")) * apart * apart)
    return run.withColumn("m2", F.sum(F.col("m2") + between).over(so_far)).drop("own", "own_mean", "mean")


def merged_windows(buckets: DataFrame, size_ms: int, slide_ms: int, running: Callable[[DataFrame], DataFrame],
                   columns: Sequence[str], whole: Sequence[Column] = ()) -> DataFrame:
    """``(tag, stretch_us, window_us, head, tail)`` of every window that holds a bucket.

    ``buckets`` has one row per ``tag`` and ``bucket_us``, a multiple of the slide. ``running`` turns the
    ``columns`` of buckets into running values. ``head`` has those of the window's part in its own stretch,
    ``tail`` those of its part in the next; one of them may be null. ``whole`` are aggregates over all buckets
    that the windows of a stretch may hold, given to each of its windows.
    """
    slides, size, slide = check_window(size_ms, slide_ms), size_ms * 1000, slide_ms * 1000
    order, _ = _running()
    bucket, stretch, early = F.col("bucket_us"), F.col("stretch_us"), F.col("early")
    following = F.lead("bucket_us").over(order)
    # A running value holds until the next bucket that has readings.
    windows = F.when(early, bucket - F.coalesce(following, stretch - slide)).otherwise(
        F.coalesce(following, stretch + F.lit(2 * size - slide)) - bucket) / slide
    run = running(_dealt(buckets, size_ms, slide_ms)).withColumn("windows", windows.cast("int"))
    piece = F.struct("bucket_us", "windows", *columns)

    def by_window(side: Column) -> Column:
        pieces = F.sort_array(F.collect_list(F.when(side, piece)))
        return F.flatten(F.transform(pieces, lambda one: F.array_repeat(one, one["windows"])))

    # Heads cover the first windows of a stretch without a gap, tails the last ones.
    rows = run.groupBy("tag", "stretch_us").agg(by_window(early).alias("heads"), by_window(~early).alias("tails"), *whole)
    kept = [name for name in rows.columns if name not in ("heads", "tails")]
    at = F.col("at")
    return (
        rows.select(*kept, "heads", "tails", F.explode(F.sequence(F.lit(0), F.lit(slides - 1))).alias("at"))
        .select(*kept, (stretch + at * F.lit(slide)).alias("window_us"), F.get("heads", at).alias("head"),
                F.get("tails", at - F.lit(slides) + F.size("tails")).alias("tail"))
        .where(F.col("head").isNotNull() | F.col("tail").isNotNull())
    )


def both(name: str) -> Column:
    """The sum of a running value over both parts of a window."""
    return F.coalesce(F.col(f"head.{name}"), F.lit(0)) + F.coalesce(F.col(f"tail.{name}"), F.lit(0))


def merged_statistics(windows: DataFrame) -> DataFrame:
    """Replace the two partials of each window by its count, mean, population stdev, max and min."""
    head, tail = F.col("head"), F.col("tail")
    apart = head["total"] / head["n"] - tail["total"] / tail["n"]
    between = F.coalesce(head["n"] * tail["n"] / (head["n"] + tail["n"]) * apart * apart, F.lit(0.0))
    top, low = F.greatest(head["max"], tail["max"]), F.least(head["min"], tail["min"])
    return windows.withColumns({
        "count": both("n"), "mean": both("total") / both("n"),
        # Equal readings have no spread, whatever rounding the merge left.
        "stdev": F.when(top == low, F.lit(0.0)).otherwise(F.sqrt((both("m2") + between) / both("n"))),
        "max": top, "min": low,
    }).drop("head", "tail")
