"""Observation scores against numpy, whatever the columns' units and the order of lines."""

from __future__ import annotations

import operator

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantstream.operators.monitor import pattern_scores
from plantstream.plans import observations


def _expected(x: np.ndarray, share: float) -> np.ndarray:
    x = x[:, x.min(axis=0) < x.max(axis=0)]
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    _, singular, directions = np.linalg.svd(z, full_matrices=False)
    part = np.cumsum(singular**2) / (singular**2).sum()
    k = 1 + next(i for i, reached in enumerate(part) if reached >= share - 1e-12)
    scores = z @ directions[:k].T
    return np.column_stack([(scores**2 / (singular[:k] ** 2 / len(z))).sum(axis=1), ((z - scores @ directions[:k]) ** 2).sum(axis=1)])


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("share", [0.5, 0.9])
def test_scores_of_given_observations(spark, request, scratch, scale, share):
    root = request.getfixturevalue(scale)
    rows = [row for row in observations.numeric_csv_scan(spark, root).collect() if np.isfinite(row.features).all()]
    want = _expected(np.array([row.features for row in rows]), share)
    found = observations.process_monitor_job(spark, root, share=share, output=f"{scratch}/scores").collect()
    key = operator.itemgetter(0, 1)
    assert len(found) == len(rows)
    assert sorted(map(key, found)) == sorted(map(key, rows))
    order = {key(row): k for k, row in enumerate(rows)}
    for row in found:
        assert (row.t2, row.spe) == pytest.approx(tuple(want[order[key(row)]]), rel=1e-6, abs=1e-6)


def test_units_and_constant_columns(spark):
    x, unit = F.col("id").cast("double"), F.lit(1e-7)
    cells = [x, x * x, (x * 7) % 31, F.lit(7.0)]
    rows = spark.range(200).select("id", F.array(*cells).alias("features"), F.array(*[c * unit + 3 for c in cells]).alias("other"))
    one, two = (pattern_scores(rows, keep=("id",), col=col).orderBy("id").collect() for col in ("features", "other"))
    assert sum(row.t2 for row in one) / 200 == pytest.approx(round(sum(row.t2 for row in one) / 200), abs=1e-9)
    for a, b in zip(one, two, strict=True):
        assert (a.t2, a.spe) == pytest.approx((b.t2, b.spe), rel=1e-5, abs=1e-6)


def test_no_pattern(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [float("nan"), 2.0]), (4, [None, 1.0]), (5, None)],
                                 "id long, features array<double>")
    assert [tuple(row) for row in pattern_scores(rows, keep=("id",)).orderBy("id").collect()] == [(1, 0.0, 0.0), (2, 0.0, 0.0)]
    assert pattern_scores(rows.limit(0), keep=("id",)).isEmpty()
