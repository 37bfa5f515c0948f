"""Deviation flags and counts against a brute force in exact rational arithmetic."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime
from fractions import Fraction

import pytest

from frames import spark_frame
from plantstream.operators import deviations, readings
from plantstream.plans import history

BATCH_MS = 500
EPOCH = datetime(1970, 1, 1)


def exact_flags(rows):
    """{(tag, timestamp, value) -> [flags...]} per reading, with sd compared through squares."""
    batches = defaultdict(list)
    for tag, ts, v in rows:
        batches[(tag, ts // BATCH_MS)].append((ts, v))
    out = defaultdict(list)
    for (tag, _), pts in batches.items():
        xs = [Fraction(v) for _, v in pts]
        n = len(xs)
        mean = sum(xs) / n
        var = sum((x - mean) ** 2 for x in xs) / n
        for (ts, v), x in zip(pts, xs):
            d = x - mean
            out[(tag, ts, v)].append(tuple(int(d > 0 and d * d > k * k * var) for k in (0, 1, 2)))
    return out


def made_up_readings(spark):
    # Made-up readings: a two-reading batch (exactly at mean + 1 sd), a constant batch, a single
    # reading, repeats, a wide batch with one outlier, and values that are not exact in binary.
    rows = [
        ("a", 1000, 1.0), ("a", 1100, 3.0),
        ("a", 1500, 5.0), ("a", 1600, 5.0), ("a", 1700, 5.0),
        ("a", 2000, 7.0),
        ("b", 1000, 0.1), ("b", 1001, 0.1), ("b", 1002, 0.1), ("b", 1003, 0.2),
        ("b", 1004, 0.1), ("b", 1005, 0.1), ("b", 1006, 0.1),
        ("b", 3000, 10.0), ("b", 3001, 10.0), ("b", 3002, 10.0), ("b", 3003, 10.0),
        ("b", 3004, 10.0), ("b", 3005, 10.0), ("b", 3006, 10.0), ("b", 3007, 100.0),
        ("c", -499, 2.0), ("c", -1, 4.0), ("c", 0, 8.0),
        ("d", 5000, 0.3), ("d", 5001, 0.1), ("d", 5002, 0.2),
    ]
    events = spark.createDataFrame(
        [(t, ts, v) for t, ts, v in rows] + [(None, 1, 1.0), ("e", None, 1.0), ("e", 2, float("nan"))],
        "tag_name string, timestamp_ms bigint, value double",
    )
    return rows, readings.keyed_readings(events)


def _check(rows, actual):
    expected = exact_flags(rows)
    got = defaultdict(list)
    for r in actual.itertuples(index=False):
        got[(r.tag, r.timestamp, r.value)].append((r.above_mean, r.above_1sd, r.above_2sd))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected.items()}


def test_flags_made_up(spark):
    rows, r = made_up_readings(spark)
    f = spark_frame(deviations.deviation_flags(r).select("tag", "timestamp", "value", *deviations.FLAG_COLUMNS))
    _check(rows, f)
    # Laws: flags are nested; a two-reading batch never reaches 1 sd.
    assert (f.above_mean >= f.above_1sd).all() and (f.above_1sd >= f.above_2sd).all()
    assert f[(f.tag == "a") & (f.timestamp == 1100)].above_1sd.tolist() == [0]
    assert f[(f.tag == "b") & (f.value == 100.0)][["above_mean", "above_1sd", "above_2sd"]].values.tolist() == \
        [[1, 1, 1]]


def test_stuck_sensor_has_few_values_to_sum(spark):
    # Made-up sensor: 300,000 readings of two values in one batch, the larger exactly at mean + 1 sd.
    r = spark.range(300_000).selectExpr(
        "'stuck' AS tag", "1000L AS timestamp", "timestamp_millis(1000) AS ts", "IF(id % 2 = 0, 0.1D, 0.3D) AS value")
    flags = deviations.deviation_flags(r).groupBy("value", *deviations.FLAG_COLUMNS).count().collect()
    assert sorted(map(tuple, flags)) == [(0.1, 0, 0, 0, 150_000), (0.3, 1, 0, 0, 150_000)]


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_flags_tables(spark, request, scale):
    root = request.getfixturevalue(scale)
    r = history.history_readings(spark, root)
    rows = [(x.tag, x.timestamp, x.value) for x in r.select("tag", "timestamp", "value").collect()]
    _check(rows, spark_frame(history.history_deviation_flags(spark, root)))


def test_counts_are_window_sums(spark):
    rows, r = made_up_readings(spark)
    expected = exact_flags(rows)
    c = spark_frame(deviations.deviation_counts(r, size_ms=4000, slide_ms=2000))
    sums = defaultdict(lambda: [0, 0, 0])
    for (tag, ts, _), flags in expected.items():
        for start in (ts // 2000 * 2000, ts // 2000 * 2000 - 2000):
            for fl in flags:
                for k in range(3):
                    sums[(tag, start)][k] += fl[k]
    got = {(row.tag, int((row.window_start - EPOCH).total_seconds() * 1000)): [row.above_mean, row.above_1sd, row.above_2sd]
           for row in c.itertuples(index=False)}
    assert got == dict(sums)
