"""Stream jobs replayed over landed files equal the batch jobs, and survive a stop and restart."""

from __future__ import annotations

import json
import math
import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, spark_frame
from plantstream import settings
from plantstream.operators import readings, stats
from plantstream.plans.outputs import output_messages
from plantstream.sources import messages
from plantstream.streaming import jobs, live

FILES = 4


def _land(frames: list[pd.DataFrame], folder: str) -> str:
    """Write one parquet file per frame, modification times ascending in list order."""
    os.makedirs(folder)
    t0 = time.time() - 100
    for i, pdf in enumerate(frames):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pdf.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (t0 + i, t0 + i))
    return folder


def _made_up_events() -> pd.DataFrame:
    # Made-up sensor history: three tags over ten minutes, with some readings arriving an hour late.
    rows = []
    for i in range(240):
        tag = ("FT-1", "PT-2", "TT-3")[i % 3]
        ts = 1_709_532_000_000 + i * 2_500
        late = 3_600_000 if i % 17 == 0 else 0
        rows.append((tag, "m", "1", "analog", "T1", "PB1", ts, float((i * 37) % 11) + 0.5, ts + late))
    rows.append(("FT-1", "m", "1", "analog", "T1", "PB1", 1_709_532_000_000, 3.5, 1_709_532_000_000))
    pdf = pd.DataFrame(rows, columns=["tag_name", "measurement_type", "tag_id", "tag_type", "train",
                                      "process_block", "timestamp_ms", "value", "arrival_ms"])
    pdf["arrival_ts"] = pd.to_datetime(pdf.pop("arrival_ms"), unit="ms", utc=True).astype("datetime64[us, UTC]")
    return pdf.sort_values("arrival_ts", kind="stable").reset_index(drop=True)


def _records(pdf: pd.DataFrame) -> pd.DataFrame:
    body = pdf.apply(lambda r: json.dumps({
        "tagName": r.tag_name, "measurementType": r.measurement_type, "tagId": r.tag_id, "tagType": r.tag_type,
        "train": r.train, "processBlock": r.process_block, "timestamp": int(r.timestamp_ms), "value": r.value,
    }), axis=1)
    return pd.DataFrame({
        "key": [None] * len(pdf), "value": body.str.encode("utf-8"), "topic": "sensor-topic",
        "partition": pd.Series([0] * len(pdf), dtype="int32"), "offset": range(len(pdf)),
        "timestamp": pdf["arrival_ts"].dt.tz_localize(None).astype("datetime64[us]"),
    })


def _same(x, y) -> bool:
    if isinstance(x, dict) and isinstance(y, dict):
        return x.keys() == y.keys() and all(_same(x[k], y[k]) for k in x)
    if isinstance(x, list) and isinstance(y, list):
        return len(x) == len(y) and all(_same(p, q) for p, q in zip(x, y))
    if isinstance(x, float) or isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)
    return x == y


def test_live_windows_equal_batch_after_a_restart(spark, scratch):
    # Nothing arrives for over two minutes, so some windows are empty.
    recs = _records(_made_up_events().head(200).drop(range(60, 120)).reset_index(drop=True))
    parts = [part for _, part in recs.groupby(recs.index * FILES // len(recs))]
    folder, outputs = f"{scratch}/records", settings.ALL_OUTPUTS

    def publish(messages, number):
        messages.write.mode("overwrite").parquet(f"{scratch}/messages/batch={number}")

    def run():
        # Replayed records have their arrival time as the clock.
        records = jobs.file_stream(spark, folder, jobs.KAFKA_RECORD_SCHEMA, files_per_trigger=1)
        jobs.run_to_end(live.start_window_job(
            jobs.topic_readings(records), f"{scratch}/job", publish, outputs=outputs, grace_ms=0,
            trigger={"availableNow": True}, clock=F.col("ts")))

    _land(parts[:2], folder)
    run()
    for k, part in enumerate(parts[2:]):
        part.to_parquet(f"{folder}/later-{k}.parquet", index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        run()
    assert live.late_readings(spark, f"{scratch}/job").isEmpty()
    end = recs["timestamp"].max()
    expected = output_messages(jobs.topic_readings(spark.read.parquet(folder)), outputs).where(F.col("window_end") <= F.lit(end))
    published = spark.read.parquet(f"{scratch}/messages").drop("batch")
    a, b = ({(r.topic, r.window_start): json.loads(r.value) for r in df.collect()} for df in (published, expected))
    assert published.count() == len(a)
    assert a.keys() == b.keys()
    assert [] in a.values()
    for key in a:
        assert _same(a[key], b[key]), key
    # A record that arrived before windows already published is kept and told.
    recs.head(1).to_parquet(f"{folder}/too-late.parquet", index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
    run()
    assert live.late_readings(spark, f"{scratch}/job").count() == 1


def test_live_job_rejects_rate_limits(spark, scratch):
    with pytest.raises(ValueError, match="maxOffsetsPerTrigger"):
        live.start_live_job(spark, scratch, source_options={"maxOffsetsPerTrigger": "10"})


def test_preview_runs_over_every_batch(spark, scratch):
    folder = _land([_made_up_events().head(20)], f"{scratch}/events")
    stream = jobs.file_stream(spark, folder, spark.read.parquet(folder).schema)
    q = jobs.preview(stream.select("tag_name", "value"), rows=5)
    q.processAllAvailable()
    progress = q.recentProgress
    q.stop()
    assert q.exception() is None
    assert sum(p["numInputRows"] for p in progress) == 20


def test_ingest_decodes_once(spark, scratch, monkeypatch):
    """The events and the quarantine of a micro-batch come from one decoding. The broken record is made up."""
    calls = []

    def counted(*args, _decode=messages.decode_frame, **kwargs):
        calls.append(args)
        return _decode(*args, **kwargs)
    monkeypatch.setattr(messages, "decode_frame", counted)
    monkeypatch.setattr(jobs, "decode_frame", counted, raising=False)
    good = ('{"tagName": "a", "measurementType": "m", "tagId": "1", "tagType": "t", "train": "x", "processBlock": "b", '
            '"timestamp": 5, "value": 2.5}')
    batch = spark.createDataFrame([(0, n, None, text) for n, text in enumerate([good, "{'broken", None])],
                                  "kafka_partition int, kafka_offset bigint, kafka_ts timestamp, value string")
    jobs.ingest_batches(f"{scratch}/events", f"{scratch}/quarantine")(batch, 0)
    assert len(calls) == 1
    assert [(r.tag_name, r.timestamp, r.value) for r in spark.read.parquet(f"{scratch}/events").collect()] == [("a", 5, 2.5)]
    rejected = spark.read.parquet(f"{scratch}/quarantine").select("kafka_offset", "value").collect()
    assert sorted(map(tuple, rejected)) == [(1, "{'broken"), (2, None)]


def test_partials_are_dealt_to_windows_behind_the_shuffle(spark):
    rows = [("a", 1_000 * 37 * k, float(k * k % 7)) for k in range(20)] + [("b", 5, 1.0), ("b", 700_001, None)]
    events = spark.createDataFrame(rows, "tag_name string, timestamp_ms bigint, value double")
    found = jobs.watermarked_stats(events)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.index("Generate explode") < plan.index("Exchange")
    assert_same_rows(spark_frame(found), spark_frame(stats.summary_stats(readings.keyed_readings(events))))
