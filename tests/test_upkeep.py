"""Redelivery counts, tags without a range and hot tags against plain Python on the given tables; edges of scans and correlations."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from plantstream.operators.correlation import correlation_matrix
from plantstream.plans import history, upkeep
from plantstream.sources import csvlines, messages
from test_messages import _event, _records, json


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_redelivered_records(spark, request, scale):
    root = request.getfixturevalue(scale)
    table = spark.read.parquet(f"{root}/sensor_messages.parquet")
    valid = {row[0] for row in messages.split_decoded(table).select("_msg").distinct().collect()}
    records, offsets = defaultdict(int), defaultdict(dict)
    for row in table.collect():
        records[row.topic, row.kafka_partition] += 1
        offsets[row.topic, row.kafka_partition][row.kafka_offset] = (row.msg_key, row.value)
    want = set()
    for place, sent in offsets.items():
        seen, again = set(), 0
        for _, event in sorted(sent.items(), key=lambda item: item[0]):
            again += event in seen and event[1] in valid
            seen.add(event)
        want.add((*place, records[place], len(sent), records[place] - len(sent), again))
    assert {tuple(row) for row in upkeep.redelivered_records(spark, root).collect()} == want
    once = upkeep.events_once_per_offset(spark, root)
    resent = {(row[0], row[1]): row[2] for row in once.groupBy("topic", "kafka_partition").agg(F.sum(F.col("resent").cast("int"))).collect()}
    assert resent == {row[:2]: row[-1] for row in want}
    assert once.count() == sum(event[1] in valid for sent in offsets.values() for event in sent.values())


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_range_check_lists_tags_without_range(spark, request, scratch, scale):
    root = request.getfixturevalue(scale)
    known = {row.tag_name for row in spark.read.parquet(f"{root}/tag_ranges.parquet").collect()}
    events = spark.read.parquet(f"{root}/sensor_events.parquet").collect()
    want = Counter(row.tag_name for row in events if None not in (row.tag_name, row.timestamp_ms, row.value)
                   and math.isfinite(row.value) and row.tag_name not in known)
    found = upkeep.range_check_job(spark, root, f"{scratch}/tags")
    assert found.count() == upkeep.range_check(spark, root).count()
    listed = spark.read.parquet(f"{scratch}/tags").collect()
    assert want and sorted((row.tag, row.readings) for row in listed) == sorted(want.items())


def test_hot_tags(spark, sf001):
    windows = defaultdict(list)
    for row in history.history_deviation_counts(spark, sf001).where("above_2sd > 0").collect():
        windows[row.window_start].append((row.above_2sd, row.tag))
    want = {(start, 1 + sum(x > count for x, _ in tags), tag, count) for start, tags in windows.items() for count, tag in tags}
    found = upkeep.deviation_hot_tags(spark, sf001).select("window_start", "rank", "tag", "above_2sd").collect()
    assert {tuple(row) for row in found} == {row for row in want if row[1] <= upkeep.HOT_TAGS}


def test_text_after_the_object_is_rejected(spark):
    # Made-up records: each holds a sound event and something that makes it unsound.
    sound = json.dumps(_event())
    texts = [sound, sound + "][{x}", sound + "] [{}", json.dumps(_event(extra="a][b]")),
             sound.replace(str(_event()["timestamp"]), "1709532000000.0000000000000000001")]
    assert [row.kafka_offset for row in messages.rejected_messages(_records(spark, texts)).orderBy("kafka_offset").collect()] == [1, 2, 4]


def test_blank_last_cell_is_a_cell(spark):
    lines = spark.createDataFrame([("1,2,3",), ("4,5,6, ",), ("4,5,6,,",), (" 7 ,8,9\r",), ("7,8,9,\r",)], "line string")
    assert [row.line for row in csvlines.rejected_lines(lines).collect()] == ["4,5,6, "]


@pytest.mark.parametrize("scale", [1e-9, 1.0, 1e9])
def test_correlation_does_not_depend_on_scale(spark, scale):
    rows = spark.range(100).select(F.array(F.col("id") * F.lit(scale), (F.col("id") * 7 % 31).cast("double")).alias("features"))
    found = {(row.i, row.j): row.corr for row in correlation_matrix(rows).collect()}
    assert found[0, 1] == pytest.approx(0.0694, abs=0.2) and found[0, 1] is not None
    assert found[0, 1] == pytest.approx(rows.select(F.corr(F.col("features")[0], F.col("features")[1])).first()[0], abs=1e-9)
