"""JSON payloads, window envelopes and the topic messages, checked after parsing."""

from __future__ import annotations

import json
import os
from collections import defaultdict
from datetime import datetime

import pytest

from plantstream import settings
from plantstream.operators import readings
from plantstream.plans import history
from plantstream.sources import messages as decoding

EPOCH = datetime(1970, 1, 1)


def _ms(dt) -> int:
    return int(round((dt - EPOCH).total_seconds() * 1000))


def test_stats_payload_rounds_to_six_decimals(spark, sf001):
    stats = {(r.tag, r.window_start): r for r in history.history_summary_stats(spark, sf001).collect()}
    payloads = history.history_stats_payload(spark, sf001).collect()
    assert len(payloads) == len(stats)
    for p in payloads:
        obj = json.loads(p.payload)
        s = stats[(p.tag, p.window_start)]
        assert obj["tag"] == p.tag and obj["stats"]["count"] == s["count"]
        for k in ("mean", "stdev", "max", "min"):
            assert obj["stats"][k] == pytest.approx(s[k], abs=5.000001e-7)


def test_envelope_orders_tags_and_fills_gaps(spark, sf001):
    payloads = defaultdict(dict)
    for p in history.history_stats_payload(spark, sf001).collect():
        payloads[_ms(p.window_start)][p.tag] = json.loads(p.payload)
    env = {_ms(r.window_start): (r.window_end, json.loads(r.value))
           for r in history.history_stats_envelope(spark, sf001).collect()}
    slide = settings.STATS_SLIDE_MS
    lo, hi = min(payloads), max(payloads)
    assert sorted(env) == list(range(lo, hi + slide, slide))
    for start, (end, items) in env.items():
        assert _ms(end) - start == settings.STATS_WINDOW_MS
        tags = sorted(payloads.get(start, {}), key=lambda t: t.encode("utf-8"))
        assert items == [payloads[start][t] for t in tags]


def _python_raw_series(spark, root):
    """Per window start (ms): {tag: [(timestamp, value), ...]} from the decoded records, by arrival."""
    recs = spark.read.parquet(f"{root}/sensor_messages.parquet")
    decoded = decoding.decode_events(recs, keep=("kafka_ts",)).collect()
    size, slide = settings.SERIES_WINDOW_MS, settings.SERIES_SLIDE_MS
    windows = defaultdict(lambda: defaultdict(list))
    for r in decoded:
        us = int(round((r.kafka_ts - EPOCH).total_seconds() * 1_000_000))
        first = (us // (slide * 1000)) * slide
        for k in range(size // slide):
            windows[first - k * slide][r.tag_name].append((r.timestamp, r.value))
    return windows


def test_backfill_writes_topic_folders(spark, sf001, scratch):
    out = f"{scratch}/backfill"
    first = history.history_backfill_job(spark, sf001, out)
    rows = sorted((r.topic, r.window_start, r.value) for r in first.collect())
    assert {t for t, _, _ in rows} == set(settings.OUTPUT_TOPICS.values())
    folders = sorted(f for f in os.listdir(out) if f.startswith("topic="))
    assert folders == sorted(f"topic={t}" for t in settings.OUTPUT_TOPICS.values())
    again = sorted((r.topic, r.window_start, r.value) for r in history.history_backfill_job(spark, sf001, out).collect())
    assert again == rows
    env = {(r.window_start, r.value) for r in history.history_stats_envelope(spark, sf001).collect()}
    assert {(w, v) for t, w, v in rows if t == settings.SUMMARY_STATS_TOPIC} == env
