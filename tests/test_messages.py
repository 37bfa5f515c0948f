"""Decoding of topic records: the typed events and the quarantine, against a Python decoder."""

from __future__ import annotations

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from plantstream.sources import messages

STRING_KEYS = ("tagName", "measurementType", "tagId", "tagType", "train", "processBlock")


def _reject_constant(name):
    raise ValueError(name)


def python_decode(text):
    """The eight fields of a valid event, or None; strict JSON, one object, exact kinds."""
    if text is None:
        return None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for k in STRING_KEYS:
        if not isinstance(obj.get(k), str):
            return None
        out.append(obj[k])
    ts, v = obj.get("timestamp"), obj.get("value")
    if isinstance(ts, bool) or not isinstance(ts, (int, float)):
        return None
    if isinstance(ts, float) and not ts.is_integer():
        return None
    if not -(2 ** 63) <= int(ts) <= 2 ** 63 - 1:
        return None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return (*out, int(ts), float(v))


def _event(**over):
    e = {"tagName": "FT-101", "measurementType": "flow", "tagId": "101", "tagType": "analog",
         "train": "T1", "processBlock": "PB1", "timestamp": 1709532000000, "value": 2.5}
    e.update(over)
    return {k: v for k, v in e.items() if v is not ...}


# Made-up topic records, valid and invalid, covering each rule of the decoder.
MADE_UP = [
    json.dumps(_event()),
    json.dumps(_event(tagName='q"uote\\slash é')),
    json.dumps(_event(timestamp=1709532000.000, value=7)),
    json.dumps(_event(extra="ignored")),
    "  " + json.dumps(_event(tagName="  padded  ")) + "  ",
    json.dumps(_event(timestamp=1.9)),
    json.dumps(_event(tagId=101)),
    json.dumps(_event(value="2.5")),
    json.dumps(_event(value="NaN")),
    json.dumps(_event(value=None)),
    json.dumps(_event(train=...)),
    json.dumps(_event()).replace('"tagName"', '"tagname"'),
    json.dumps(_event())[:-5],
    json.dumps(_event()) + " trailing",
    json.dumps(_event()) + json.dumps(_event()),
    "[" + json.dumps(_event()) + "]",
    json.dumps(_event()).replace('"', "'"),
    "",
    None,
    json.dumps(_event(timestamp=2 ** 64)),
    json.dumps(_event(value=True)),
]


def _records(spark, texts):
    rows = [(0, i, f"2024-03-04 07:00:{i % 60:02d}", t) for i, t in enumerate(texts)]
    schema = "kafka_partition int, kafka_offset bigint, kafka_ts string, value string"
    return spark.createDataFrame(rows, schema).withColumn("kafka_ts", F.col("kafka_ts").cast("timestamp"))


def test_decode_made_up(spark):
    recs = _records(spark, MADE_UP + MADE_UP[:3])
    got = sorted(tuple(r) for r in messages.decode_events(recs).collect())
    want = sorted(d for d in map(python_decode, MADE_UP + MADE_UP[:3]) if d is not None)
    assert got == want
    assert len(want) == 8
    rejected = messages.rejected_messages(recs).collect()
    assert sorted(r.kafka_offset for r in rejected) == \
        [i for i, t in enumerate(MADE_UP) if python_decode(t) is None]


def test_fail_mode_stops_on_malformed(spark):
    recs = _records(spark, [json.dumps(_event()), "{cut short"])
    with pytest.raises((PySparkException, Py4JJavaError)):
        messages.decode_events(recs, mode="fail").collect()
    assert messages.decode_events(recs).count() == 1
