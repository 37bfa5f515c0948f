"""Replayed history: decoding its messages gives every complete event back, and the other rows are set aside."""

from __future__ import annotations

import json
import math
import struct
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from plantstream.plans.replay import event_messages, history_replay_job
from plantstream.sources.messages import EVENT_COLUMNS, decode_events

FIELDS = [name if name != "timestamp" else "timestamp_ms" for name in EVENT_COLUMNS]


def _bits(row) -> tuple:
    return *row[:-1], struct.pack("d", row[-1])


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_messages_and_rows_set_aside_add_up(spark, request, scratch, scale):
    root = request.getfixturevalue(scale)
    events = spark.read.parquet(f"{root}/sensor_events.parquet")
    rows = [tuple(row) for row in events.select(*FIELDS).collect()]
    complete = [row for row in rows if None not in row and math.isfinite(row[-1])]
    sent = history_replay_job(spark, root, f"{scratch}/replay")
    assert Counter(map(_bits, decode_events(sent).collect())) == Counter(map(_bits, complete))
    aside = spark.read.parquet(f"{scratch}/replay/set_aside")
    assert aside.schema == events.schema and aside.count() == len(rows) - len(complete) > 0
    # Each tag is sent by one task, in order of arrival.
    files, order = defaultdict(set), defaultdict(list)
    for row in sent.select("*", F.col("_metadata.file_path").alias("file")).collect():
        assert row.topic == "sensor-topic" and json.loads(row.value)["tagName"] == row.msg_key
        files[row.msg_key].add(row.file)
        order[row.msg_key].append(row.arrival_ts)
    assert all(len(found) == 1 for found in files.values()) and all(times == sorted(times) for times in order.values())


def test_text_and_numbers_stay_unchanged(spark):
    # Made-up events with text and numbers that are hard to write as JSON.
    texts = ['a"b', '"value":-0.0}', "tab\tand\nline", "Zähler ]}", "\\", "", "\u0001 😀", "][", "null"]
    numbers = [-0.0, 0.1, 1e-320, 1.7976931348623157e308, 0.1 + 0.2, 123456789012345678.0, -5.0, 1e22, 2.0**-1074]
    rows = [(text, "m", text, "analog", "A", text, stamp, number)
            for text, number, stamp in zip(texts, numbers, [0, -1, 2**63 - 1, -(2**63), 5, 6, 7, 8, 9], strict=True)]
    events = spark.createDataFrame(rows, ", ".join(f"{name} {'long' if name == 'timestamp_ms' else 'double' if name == 'value' else 'string'}"
                                                   for name in FIELDS)).withColumn("arrival_ts", F.current_timestamp())
    found = decode_events(event_messages(events)).collect()
    assert Counter(map(_bits, found)) == Counter(map(_bits, rows))
