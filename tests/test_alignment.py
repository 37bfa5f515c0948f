"""Correlation of tags lined up in time against a plain loop over all instants."""

from __future__ import annotations

import numpy as np
import pytest

from plantstream.operators import alignment
from plantstream.sources import csvlines


def plain(rows: list[tuple[str, int, float]]) -> dict[tuple[str, str], tuple[int, float | None]]:
    instants = sorted({t // 60_000 * 60_000 + 60_000 for _, t, _ in rows})
    series = {}
    for tag in {tag for tag, _, _ in rows}:
        own = sorted((t, v) for name, t, v in rows if name == tag)
        times = [t for t, _ in own]
        found = np.searchsorted(times, instants)
        series[tag] = np.array([own[k - 1][1] if k else np.nan for k in found])
    out = {}
    for a, x in series.items():
        for b, y in series.items():
            there = ~np.isnan(x) & ~np.isnan(y)
            p, q = x[there], y[there]
            varies = len(p) > 1 and np.ptp(p) > 0 and np.ptp(q) > 0
            out[a, b] = (len(p), 1.0 if a == b else float(np.corrcoef(p, q)[0, 1]) if varies else None)
    return out


def check(readings) -> None:
    rows = [tuple(r) for r in readings.select("tag", "timestamp", "value").collect()]
    got = {(r.tag_i, r.tag_j): (r.instants, r.corr) for r in alignment.aligned_correlation(readings).collect()}
    want = plain(rows)
    assert got.keys() == want.keys()
    for pair, (n, corr) in want.items():
        assert got[pair] == (n, pytest.approx(corr, abs=1e-8)), pair


def test_made_up_readings(spark):
    # Made-up tags: one that starts late, one constant, one that settles before another starts, one reading alone.
    rows = [("a", k * 45_000, float(k * k % 17)) for k in range(60)]
    rows += [("b", 1_000_000 + k * 70_000, float(k * 5 % 7) * 1e-7 + 3) for k in range(20)]
    rows += [("c", k * 90_000, 4.0) for k in range(9)] + [("d", 0, 1.0), ("d", 100_000, 2.0), ("d", 100_000, 5.0), ("e", -5, 1.0)]
    check(spark.createDataFrame(rows, "tag string, timestamp bigint, value double"))
    assert alignment.aligned_correlation(spark.createDataFrame([], "tag string, timestamp bigint, value double")).isEmpty()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_tag_files(spark, request, scale):
    lines = spark.read.parquet(f"{request.getfixturevalue(scale)}/tag_file_lines.parquet")
    check(csvlines.parse_tag_lines(lines.withColumn("tag", csvlines.tag_from_path("file_path"))))
