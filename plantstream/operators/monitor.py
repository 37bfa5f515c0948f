"""Scoring whole observations against the way their columns usually move together.

The usual pattern is the first principal components of the standardized columns. Tasks sum up the products
of the columns and score the observations; the driver sees one matrix of columns by columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from plantstream.operators.correlation import column_summary, products

#: Share of the total variance that the usual pattern explains.
SHARE = 0.9
#: Shares within this distance are equal, so that rounding adds no component.
ROUNDING = 1e-12


def usual_pattern(correlation: np.ndarray, share: float = SHARE) -> tuple[np.ndarray, np.ndarray]:
    """Variances and directions (as columns) of the fewest principal components that reach ``share`` of the variance."""
    variances, directions = np.linalg.eigh(correlation)
    variances, directions = variances[::-1], directions[:, ::-1]
    count = 1 + int(np.argmax(np.cumsum(variances) >= (share - ROUNDING) * variances.sum())) if len(variances) else 0
    return variances[:count], directions[:, :count]


def pattern_scores(observations: DataFrame, *, keep: tuple[str, ...], col: str = "features", share: float = SHARE) -> DataFrame:
    """``(*keep, t2, spe)`` for each observation whose cells are all finite.

    ``t2`` tells how unusually strong an observation is within the pattern: its squared scores, each divided by
    the variance of its component. ``spe`` tells how far it breaks the pattern: the squared distance between the
    standardized observation and its projection. Constant columns are left out; if all are, both are 0.
    ``col`` is an ``array<double>`` column of one length.
    """
    sound = observations.where(F.forall(col, lambda cell: F.coalesce(F.abs(cell) < float("inf"), F.lit(False)))).select(
        *keep, F.col(col).alias("v"))
    values = sound.select("v")
    count, mean, low, high = column_summary(values)
    varying = np.flatnonzero(low < high)
    mean, spread = mean[varying], (high - low)[varying]
    scaled = np.zeros((len(varying), len(varying)))
    if len(varying):
        chosen = values.select(F.array(*[F.get("v", F.lit(int(k))) for k in varying]).alias("v"))
        for row in products(chosen, mean, spread).toLocalIterator():
            scaled[row.i] = row.sums
    deviation = np.sqrt(np.diag(scaled) / max(count, 1))
    variances, directions = usual_pattern(scaled / max(count, 1) / np.outer(deviation, deviation), share)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("v").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)[:, varying]
            standard = (cells - mean) / spread / deviation
            scores = standard @ directions
            t2, spe = (scores**2 / variances).sum(axis=1), ((standard - scores @ directions.T) ** 2).sum(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(t2), pa.array(spe)], schema.names)

    schema = StructType([*sound.schema.fields[:-1]]).add("t2", DoubleType()).add("spe", DoubleType())
    return sound.mapInArrow(score, schema)
