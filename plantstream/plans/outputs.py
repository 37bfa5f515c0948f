"""The stream job's five outputs as messages, from any readings frame.

The outputs are the raw, min-max normalized and z-scored series (60 s windows
sliding by 1 s), the deviation counts and the summary statistics (120 s
windows sliding by 2 s). Windows and batches follow the readings' ``ts``:
the arrival time for the live job, the event time for a backfill.

A window's series message is built where the readings of all tags meet; only the readings are shuffled,
never the text, which holds each of them once for every window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream import settings
from plantstream.functions.payloads import deviations_json, series_json, stats_json
from plantstream.functions.timecols import micros
from plantstream.operators.deviations import deviation_counts
from plantstream.operators.envelope import envelopes
from plantstream.operators.series import gathered_series, scale_series_values, windowed_series
from plantstream.operators.stats import summary_stats, with_window_bounds

SERIES_KINDS = ("raw", "normalized", "standardized")
WRITERS = "spark.sql.maxConcurrentOutputFileWriters"
#: Parquet writers look at the size of what they hold after 100 rows at first; 100 messages may be hundreds of megabytes.
SIZE_CHECKS = ("parquet.page.size.row.check.min", "parquet.block.size.row.check.min")
#: A topic's row groups are one page of so much text. The compression finds a message again in the next one if it is smaller
#: than 4 MB, which takes this level.
GROUP_BYTES, ZSTD_LEVEL = 16 << 20, 9


def _check(outputs: tuple[str, ...]) -> None:
    unknown = set(outputs) - set(settings.ALL_OUTPUTS)
    if unknown:
        raise ValueError(f"unknown outputs {sorted(unknown)}; choose from {settings.ALL_OUTPUTS}")


def _check_sizes_early(spark: SparkSession) -> None:
    """Have the session's Parquet writers check sizes from the first row on, unless it says otherwise."""
    for name in SIZE_CHECKS:
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, "1")


def series_payloads(readings: DataFrame, kinds: tuple[str, ...] = SERIES_KINDS, *,
                    size_ms: int = settings.SERIES_WINDOW_MS, slide_ms: int = settings.SERIES_SLIDE_MS,
                    topics: dict[str, str] | None = None) -> DataFrame:
    """``(topic, tag, window_start, window_end, payload)`` for the chosen series kinds."""
    topics = topics or settings.OUTPUT_TOPICS
    scaled = any(k != "raw" for k in kinds)
    ws = windowed_series(readings, size_ms=size_ms, slide_ms=slide_ms, with_stats=scaled)
    stats = F.struct("mean", "stdev", "max", "min") if scaled else None
    items = [
        F.struct(F.lit(topics[k]).alias("topic"),
                 series_json("tag", scale_series_values(F.col("values"), k, stats)).alias("payload"))
        for k in kinds
    ]
    return ws.select("tag", "window_start", "window_end", F.inline(F.array(*items)))


def series_messages(readings: DataFrame, kind: str, *, size_ms: int = settings.SERIES_WINDOW_MS,
                    slide_ms: int = settings.SERIES_SLIDE_MS, span: DataFrame | None = None) -> DataFrame:
    """``(topic, window_start, window_end, value)`` of one series kind: every tag's series of a window in one JSON array.

    Messages grow with the number of tags, so the session's Parquet writers are set to check sizes from the first row on.
    """
    _check_sizes_early(readings.sparkSession)
    windows = gathered_series(readings, kind, size_ms=size_ms, slide_ms=slide_ms, span=span)
    return with_window_bounds(windows, size_ms).select(
        F.lit(settings.OUTPUT_TOPICS[kind]).alias("topic"), "window_start", "window_end", F.to_json("series").alias("value"))


def stats_payloads(readings: DataFrame, *, size_ms: int = settings.STATS_WINDOW_MS,
                   slide_ms: int = settings.STATS_SLIDE_MS, topic: str = settings.SUMMARY_STATS_TOPIC) -> DataFrame:
    s = summary_stats(readings, size_ms=size_ms, slide_ms=slide_ms)
    return s.select(F.lit(topic).alias("topic"), "tag", "window_start", "window_end", stats_json().alias("payload"))


def deviation_payloads(readings: DataFrame, *, batch_ms: int = settings.BATCH_MS,
                       size_ms: int = settings.STATS_WINDOW_MS, slide_ms: int = settings.STATS_SLIDE_MS,
                       topic: str = settings.DEVIATION_TOPIC) -> DataFrame:
    c = deviation_counts(readings, batch_ms=batch_ms, size_ms=size_ms, slide_ms=slide_ms)
    return c.select(F.lit(topic).alias("topic"), "tag", "window_start", "window_end",
                    deviations_json().alias("payload"))


def output_payloads(readings: DataFrame, outputs: tuple[str, ...] = settings.LIVE_OUTPUTS, *,
                    batch_ms: int = settings.BATCH_MS,
                    series_size_ms: int = settings.SERIES_WINDOW_MS, series_slide_ms: int = settings.SERIES_SLIDE_MS,
                    stats_size_ms: int = settings.STATS_WINDOW_MS, stats_slide_ms: int = settings.STATS_SLIDE_MS,
                    ) -> list[tuple[DataFrame, int, int]]:
    """Per-tag payload frames of the chosen outputs, each with its window size and slide."""
    _check(outputs)
    parts = []
    kinds = tuple(k for k in SERIES_KINDS if k in outputs)
    if kinds:
        parts.append((series_payloads(readings, kinds, size_ms=series_size_ms, slide_ms=series_slide_ms),
                      series_size_ms, series_slide_ms))
    if "deviations" in outputs:
        parts.append((deviation_payloads(readings, batch_ms=batch_ms, size_ms=stats_size_ms,
                                         slide_ms=stats_slide_ms), stats_size_ms, stats_slide_ms))
    if "summary" in outputs:
        parts.append((stats_payloads(readings, size_ms=stats_size_ms, slide_ms=stats_slide_ms),
                      stats_size_ms, stats_slide_ms))
    return parts


def output_messages(readings: DataFrame, outputs: tuple[str, ...] = settings.LIVE_OUTPUTS, *,
                    fill_gaps: bool = True, **durations) -> DataFrame:
    """``(topic, window_start, window_end, value)``: one JSON array message per topic and window."""
    _check(outputs)
    series = {name.removeprefix("series_"): durations[name] for name in ("series_size_ms", "series_slide_ms") if name in durations}
    frames = [series_messages(readings, k, **series) for k in SERIES_KINDS if k in outputs]
    if not fill_gaps:
        frames = [messages.where("value != '[]'") for messages in frames]
    frames += [
        envelopes(p, size_ms=size, slide_ms=slide, fill_gaps=fill_gaps, by=("topic",))
        for p, size, slide in output_payloads(readings, tuple(o for o in outputs if o not in SERIES_KINDS), **durations)
    ]
    return reduce(DataFrame.unionByName, frames)


def per_tag_messages(readings: DataFrame, outputs: tuple[str, ...] = settings.LIVE_OUTPUTS,
                     **durations) -> DataFrame:
    """``(topic, window_start, window_end, tag, value)``: one message per tag and window.

    Grouping one topic's rows of a window by tag order rebuilds that window's envelope.
    """
    frames = [
        p.select("topic", "window_start", "window_end", "tag", F.col("payload").alias("value"))
        for p, _, _ in output_payloads(readings, outputs, **durations)
    ]
    return reduce(DataFrame.unionByName, frames)


def closed_messages(readings: DataFrame, outputs: tuple[str, ...], after_us: int, until_us: int, *,
                    per_tag: bool = False, **durations) -> DataFrame:
    """The messages of every window that ends after ``after_us`` and not after ``until_us``.

    Windows without readings give ``[]``; with ``per_tag`` they give nothing. ``readings`` must hold
    all readings of these windows.
    """
    series = tuple(k for k in SERIES_KINDS if k in outputs)
    frames = []
    for chosen in (series, *((name,) for name in outputs if name not in series)):
        for p, size_ms, slide_ms in output_payloads(readings, chosen, **durations):
            size, slide = size_ms * 1000, slide_ms * 1000
            lo, hi = after_us // slide * slide + slide - size, until_us // slide * slide - size
            p = p.where(micros("window_start").between(lo, hi))
            if per_tag:
                frames.append(p.select("topic", "window_start", "window_end", "tag", F.col("payload").alias("value")))
                continue
            span = readings.sparkSession.createDataFrame(
                [(settings.OUTPUT_TOPICS[name], lo, hi) for name in chosen if lo <= hi], "topic string, lo bigint, hi bigint")
            if chosen == series:
                frames += [series_messages(readings, k, size_ms=size_ms, slide_ms=slide_ms, span=span.where(
                    F.col("topic") == settings.OUTPUT_TOPICS[k]).drop("topic")) for k in series]
                continue
            frames.append(envelopes(p, size_ms=size_ms, slide_ms=slide_ms, by=("topic",), span=span))
    return reduce(DataFrame.unionByName, frames)


def write_topic_folders(messages: DataFrame, output: str) -> None:
    """Write ``(topic, window_start, window_end, value)`` rows as one parquet folder per topic."""
    conf = messages.sparkSession.conf
    before = conf.get(WRITERS, None)
    # A task keeps a file open for each topic. Otherwise it would sort its messages by topic, on disk as they are large.
    conf.set(WRITERS, str(len(settings.ALL_OUTPUTS)))
    try:
        packed = {"compression": "zstd", "parquet.compression.codec.zstd.level": ZSTD_LEVEL,
                  "parquet.block.size": GROUP_BYTES, "parquet.page.size": 2 * GROUP_BYTES, **dict.fromkeys(SIZE_CHECKS, 1)}
        messages.write.mode("overwrite").partitionBy("topic").options(**packed).parquet(output)
    finally:
        if before is None:
            conf.unset(WRITERS)
        else:
            conf.set(WRITERS, before)


def read_topic_folders(spark, output: str) -> DataFrame:
    """The rows written by :func:`write_topic_folders`, columns in their usual order."""
    return spark.read.parquet(output).select("topic", "window_start", "window_end", "value")
