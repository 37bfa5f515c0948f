"""Pearson correlation matrices over numeric vectors, named columns or array columns.

One pass finds each column's mean and range. In a second one, every task multiplies its centred and
scaled observations, which keeps the sums of products accurate when a column's spread is small, against its
mean or by itself. The products are added up row by row of the matrix, and its entries are written by
tasks: the driver sees nothing but the means and ranges, so thousands of columns are no burden to it.

Rules: the diagonal is 1.0; off the diagonal a pair is NULL when either
column is constant over all observations (its minimum equals its maximum);
values are clipped to [-1, 1]. Fewer than two observations is an error.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Tasks that multiply at most, for each core; each of them sends a whole matrix of products.
TASKS_PER_CORE = 3
_ROWS_SENT = 64


def column_summary(values: DataFrame) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """The number of observations in the array column ``v``, and the mean, minimum and maximum of each position."""
    # Without a group, the summary of no rows is an error.
    metrics = Summarizer.metrics("count", "mean", "min", "max").summary(array_to_vector(F.col("v")))
    summary = values.groupBy(F.lit("all")).agg(metrics.alias("s")).select("s.*").first()
    if summary is None:
        return 0, np.empty(0), np.empty(0), np.empty(0)
    return int(summary["count"]), *(summary[name].toArray() for name in ("mean", "min", "max"))


def products(values: DataFrame, mean: np.ndarray, spread: np.ndarray) -> DataFrame:
    """``(i, sums)``: for each column, the sums of its centred and scaled products with every column."""
    d = len(mean)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros((d, d)), 0
        for batch in batches:
            x = (batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, d) - mean) / spread
            total += x.T @ x
            rows += batch.num_rows
        for first in range(0, d if rows else 0, _ROWS_SENT):
            part = total[first : first + _ROWS_SENT]
            sums = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * d, pa.int32()), pa.array(part.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(first, first + len(part)), pa.int32()), sums], ["i", "part"])

    tasks = TASKS_PER_CORE * values.sparkSession.sparkContext.defaultParallelism
    parts = values.coalesce(tasks).mapInArrow(run, "i int, part array<double>")
    return parts.groupBy("i").agg(vector_to_array(Summarizer.sum(array_to_vector(F.col("part")))).alias("sums"))


def correlation_matrix(vectors: DataFrame, col: str = "features") -> DataFrame:
    """Long form ``(i int, j int, corr double)``: every ordered pair of positions, d * d rows.

    ``col`` is an ``array<double>`` or vector column.
    """
    is_array = isinstance(vectors.schema[col].dataType, T.ArrayType)
    values = vectors.select((F.col(col) if is_array else vector_to_array(F.col(col))).alias("v"))
    n, mean, low, high = column_summary(values)
    if n < 2:
        raise ValueError(f"the correlation needs at least two observations, got {n}")
    # A constant column has no correlation: its products are NaN.
    sums = products(values, mean, np.where(low == high, np.nan, high - low))
    squares = sums.agg(F.sort_array(F.collect_list(F.struct("i", F.get("sums", F.col("i")).alias("square")))).alias("squares"))
    own, other = F.get("squares.square", F.col("i")), F.col("squares.square")
    scaled = F.zip_with("sums", other, lambda both, square: both / F.sqrt(own) / F.sqrt(square))
    corr = F.col("scaled")
    return sums.crossJoin(F.broadcast(squares)).select("i", F.posexplode(scaled).alias("j", "scaled")).select("i", "j", F.when(F.col("i") == F.col("j"), 1.0).when(
        F.abs(corr) < float("inf"), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("corr"))


def named_correlation(table: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """``(col_i, col_j, corr)`` over the named numeric columns; rows with a null or NaN in any are left out."""
    cols = list(columns)
    keep = F.lit(True)
    for c in cols:
        keep = keep & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    vectors = table.where(keep).select(F.array(*[F.col(c).cast("double") for c in cols]).alias("features"))
    names = F.array(*map(F.lit, cols))
    return correlation_matrix(vectors).select(
        F.get(names, F.col("i")).alias("col_i"), F.get(names, F.col("j")).alias("col_j"), "corr")


def array_vectors(table: DataFrame, col: str, *, length: int | None = None) -> DataFrame:
    """``features array<double>`` from an array column, keeping rows of the common length.

    A row is left out when the array is null, holds a null or NaN element, or
    its length differs from ``length`` (by default the most common length; only
    one row per distinct length reaches the driver).
    """
    arr = F.col(col)
    good = arr.isNotNull() & ~F.exists(arr, lambda x: x.isNull() | F.isnan(x.cast("double")))
    if length is None:
        counts = table.where(good).groupBy(F.size(arr).alias("n")).count().collect()
        if not counts:
            raise ValueError(f"column {col} holds no usable array")
        length = max(counts, key=lambda r: (r["count"], r["n"]))["n"]
    return table.where(good & (F.size(arr) == F.lit(length))).select(
        F.transform(arr, lambda x: x.cast("double")).alias("features")
    )


def matrix_lines(corr: DataFrame) -> DataFrame:
    """``(row_index, line)``: each matrix row as comma-separated cells, undefined entries as ``NaN``.

    Cells use Spark's shortest round-trip double text (``1.0``, ``-0.25``, ``1.0E-5``).
    """
    cell = F.when(F.col("corr").isNull(), F.lit("NaN")).otherwise(F.col("corr").cast("string"))
    return (
        corr.groupBy(F.col("i").alias("row_index"))
        .agg(F.sort_array(F.collect_list(F.struct(F.col("j"), cell.alias("cell")))).alias("cells"))
        .select("row_index", F.array_join(F.transform("cells", lambda c: c["cell"]), ",").alias("line"))
    )
