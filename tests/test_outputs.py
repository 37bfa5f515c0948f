"""Every output's messages against plain Python, over made-up readings timed by arrival."""

from __future__ import annotations

import json
import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from plantstream import settings
from plantstream.operators.readings import arrival_readings
from plantstream.plans import outputs
from plantstream.plans.outputs import output_messages, per_tag_messages, read_topic_folders, write_topic_folders
from test_deviations import exact_flags

START = datetime(2024, 3, 4, 6, 0, tzinfo=timezone.utc)
#: Arrival in ms, event time and value of each tag's readings. Made up: late, repeated, constant and infinite ones.
READINGS = {
    "a": [(40 * k * k, 5_000 - 7 * k, (k * 37) % 11 + 0.5) for k in range(60)] + [(0, 5_000, 0.5)],
    "é b": [(300 * k, k, 4.0) for k in range(20)] + [(100, 1, float("inf"))],
    "c": [(90_000, 3, 1.0), (90_400, 2, 3.0), (90_499, 2, -1e-3)],
}


def _windows(size_ms, slide_ms):
    """Per window start (ms) and tag, its readings (arrival, event time, value)."""
    base, found = int(START.timestamp()) * 1000, defaultdict(lambda: defaultdict(list))
    for tag, rows in READINGS.items():
        for arrival, time, value in rows:
            for start in range((base + arrival) // slide_ms * slide_ms, base + arrival - size_ms, -slide_ms):
                if value != float("inf"):
                    found[start][tag].append((base + arrival, time, value))
    return found


def _scaled(kind, values):
    low, high = min(values), max(values)
    if kind == "raw":
        return values
    if kind == "normalized":
        return [(x - low) / (high - low) if high > low else 1.0 for x in values]
    return [(x - statistics.mean(values)) / statistics.pstdev(values) if high > low else 0.0 for x in values]


def _expected(kind, rows, flags):
    if kind == "deviations":
        return [sum(flags[arrival, value][k] for arrival, _, value in rows) for k in range(3)]
    values = [value for _, _, value in rows]
    if kind == "summary":
        return [len(values), statistics.mean(values), statistics.pstdev(values), max(values), min(values)]
    points = sorted((time, value) for _, time, value in rows)
    return [x for (time, _), scaled in zip(points, _scaled(kind, [value for _, value in points])) for x in (time, scaled)]


def _numbers(item):
    if "values" in item:
        return [x for point in item["values"] for x in (point["timestamp"], point["value"])]
    return item["deviations"] if "deviations" in item else [item["stats"][name] for name in ("count", "mean", "stdev", "max", "min")]


@pytest.mark.parametrize("stats_size_ms", [settings.STATS_WINDOW_MS, settings.LONG_STATS_WINDOW_MS])
def test_outputs(spark, stats_size_ms):
    rows = [(tag, time, START + timedelta(milliseconds=arrival), value) for tag, found in READINGS.items() for arrival, time, value in found]
    readings = arrival_readings(spark.createDataFrame(rows, "tag_name string, timestamp long, kafka_ts timestamp, value double"))
    kinds = ("deviations", "summary") if stats_size_ms > settings.STATS_WINDOW_MS else settings.ALL_OUTPUTS
    messages = output_messages(readings, kinds, stats_size_ms=stats_size_ms)
    found = defaultdict(dict)
    for row in messages.collect():
        found[row.topic][int(row.window_start.replace(tzinfo=timezone.utc).timestamp() * 1000)] = json.loads(row.value)
    for kind in kinds:
        stats = kind in ("deviations", "summary")
        size, slide = (stats_size_ms, settings.STATS_SLIDE_MS) if stats else (settings.SERIES_WINDOW_MS, settings.SERIES_SLIDE_MS)
        want, got = _windows(size, slide), found[settings.OUTPUT_TOPICS[kind]]
        assert sorted(got) == list(range(min(want), max(want) + 1, slide))
        base = int(START.timestamp()) * 1000
        flags = {tag: {(time, value): one[0] for (_, time, value), one in exact_flags(
            [(tag, base + arrival, value) for arrival, _, value in rows if value != float("inf")]).items()} for tag, rows in READINGS.items()}
        for start, items in got.items():
            assert [item["tag"] for item in items] == sorted(want.get(start, {}), key=str.encode)
            for item in items:
                expected = _expected(kind, want[start][item["tag"]], flags[item["tag"]])
                assert _numbers(item) == pytest.approx(expected, rel=1e-9, abs=1e-6), (kind, start, item["tag"])
    if stats_size_ms == settings.STATS_WINDOW_MS:
        single = {(row.topic, row.window_start, row.tag): json.loads(row.value) for row in per_tag_messages(readings, ("deviations", "raw")).collect()}
        topics = [settings.OUTPUT_TOPICS[kind] for kind in ("deviations", "raw")]
        assert len(single) == sum(len(items) for topic in topics for items in found[topic].values())


@pytest.mark.parametrize("kind", ["raw", "normalized", "standardized"])
def test_series_text_is_not_shuffled(spark, kind):
    """Readings are dealt to their 60 windows behind the last shuffle."""
    readings = spark.createDataFrame([("a", 0, START, 1.0)], "tag string, timestamp long, ts timestamp, value double")
    plan = output_messages(readings, (kind,))._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate explode") < plan.index("Exchange")


def test_topic_folders(spark, scratch):
    """Messages are large and much alike: they are packed tightly and not sorted by topic, which would spill them."""
    readings = spark.createDataFrame([("a", 0, START, 1.0)], "tag string, timestamp long, ts timestamp, value double")
    messages = output_messages(readings, ("raw", "summary"))
    write_topic_folders(messages, scratch)
    assert sorted(map(tuple, read_topic_folders(spark, scratch).collect())) == sorted(map(tuple, messages.collect()))
    files = list(Path(scratch).glob("topic=*/*.parquet"))
    assert files and {pq.ParquetFile(file).metadata.row_group(0).column(2).compression for file in files} == {"ZSTD"}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.mark.parametrize("kind", ["raw", "normalized", "standardized"])
def test_writers_check_message_sizes_early(spark, scratch, kind):
    """60 messages don't end up in one row group if they are larger than that; Parquet looks after 100 rows by default."""
    readings = spark.createDataFrame([("a", 0, START, 1.0)], "tag string, timestamp long, ts timestamp, value double")
    output_messages(readings, (kind,)).coalesce(1).write.mode("overwrite").option("parquet.block.size", 256).parquet(scratch)
    [file] = Path(scratch).glob("*.parquet")
    assert pq.ParquetFile(file).metadata.num_row_groups > 1


def test_topic_folders_store_large_repeats_once(spark, scratch):
    """Neighbouring windows share most of their readings, so a message is mostly found again in the next one."""
    text = random.Random(1).randbytes(1_250_000).hex()  # made up for the test, instead of a long list of readings
    messages = spark.createDataFrame([("a", START, START, f"{k}{text}") for k in range(4)],
                                     "topic string, window_start timestamp, window_end timestamp, value string").coalesce(1)
    write_topic_folders(messages, scratch)
    assert sum(file.stat().st_size for file in Path(scratch).glob("topic=a/*.parquet")) < len(text)


def test_topic_folders_have_bounded_row_groups(spark, scratch, monkeypatch):
    """Readers take the text of a row group at once, however well it is compressed."""
    monkeypatch.setattr(outputs, "GROUP_BYTES", 1 << 10)
    readings = spark.createDataFrame([("a", 0, START, 1.0)], "tag string, timestamp long, ts timestamp, value double")
    write_topic_folders(output_messages(readings, ("raw",)).coalesce(1), scratch)
    [file] = Path(scratch).glob("topic=*/*.parquet")
    assert pq.ParquetFile(file).metadata.num_row_groups > 1
