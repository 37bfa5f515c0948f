"""Deviation flags and windowed deviation counts.

Each reading is compared with the statistics of its own tag's tumbling batch
(500 ms by default), which include the reading itself: flag k is 1 when
``value > mean + k * stdev`` (population stdev), for k = 0, 1, 2. Only the
flags are windowed; the baseline is the batch.

The batch statistics are a grouped aggregate joined back to the readings on
``(tag, batch)``. Thresholds are decided exactly: a reading whose float
margin is far from zero keeps the float answer, and the few readings within
rounding distance of a threshold (two-reading batches, which sit exactly on
mean + 1 sd, are settled by rule) are re-decided with integer arithmetic on
the exact values of the doubles, in pandas steps that only their batches reach.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plantstream import settings
from plantstream.functions.timecols import floor_to, micros, ts_from_micros
from plantstream.operators.sliding import both, merged_windows, running_sums
from plantstream.operators.stats import with_window_bounds

FLAG_COLUMNS = ("above_mean", "above_1sd", "above_2sd")

# Relative distance to a threshold below which the float result is not trusted.
BORDER_TOLERANCE = 1e-9


def baseline_join(readings: DataFrame, *, batch_ms: int = settings.BATCH_MS) -> DataFrame:
    """Every reading with the count, mean and population stdev of its tag's batch."""
    b = with_batch_stats(readings, batch_ms=batch_ms)
    return b.select(
        "tag", "timestamp", "value", "batch_start",
        F.col("batch_count"), F.col("batch_mean"), F.col("batch_stdev"),
    )


def batch_stats(readings: DataFrame, *, batch_ms: int) -> DataFrame:
    """One row per tag and batch: ``batch_us`` and the batch's count, mean, max, min and population stdev."""
    v = F.col("value")
    stats = readings.groupBy("tag", floor_to(micros("ts"), batch_ms * 1000).alias("batch_us")).agg(
        F.count(v).alias("batch_count"), F.avg(v).alias("batch_mean"), F.max(v).alias("batch_max"),
        F.min(v).alias("batch_min"), F.stddev_pop(v).alias("batch_stdev"),
    )
    return stats.withColumn(
        "batch_stdev",
        F.when(F.col("batch_max") == F.col("batch_min"), F.lit(0.0)).otherwise(F.col("batch_stdev")),
    )


def with_batch_stats(readings: DataFrame, *, batch_ms: int) -> DataFrame:
    """Every reading with ``batch_us``, ``batch_start`` and its batch's statistics.

    The statistics are a grouped aggregate (partial sums on the map side, one
    small row per batch) joined back on ``(tag, batch_us)``. A batch holding a
    large share of all readings (a sensor stuck on one timestamp) is then a
    skewed join key that adaptive execution splits over tasks, where an
    analytic window would hold it in one.
    """
    r = readings.withColumn("batch_us", floor_to(micros("ts"), batch_ms * 1000))
    return (
        r.join(batch_stats(readings, batch_ms=batch_ms), ["tag", "batch_us"], "inner")
        .withColumn("batch_start", ts_from_micros(F.col("batch_us")))
    )


def _exact_steps():
    """The three pandas steps of the exact decision, as closures.

    They are built inside a function so that Spark ships their code to the
    Python workers by value. Every double is an integer over a power of two;
    a batch's values are brought to its largest power, and the sums
    ``n``, ``S = sum x`` and ``Q = sum x^2`` are exact Python integers passed
    between the steps as decimal text. A reading is above the mean plus k sd
    exactly when ``d = n * x - S > 0`` and ``d^2 > k^2 * (n * Q - S^2)``.
    """
    def scaled(values):
        ratios = [float(x).as_integer_ratio() for x in values]
        ks = [q.bit_length() - 1 for _, q in ratios]
        return ratios, ks

    def partial(pdf: pd.DataFrame) -> pd.DataFrame:
        ratios, ks = scaled(pdf["value"].tolist())
        k = max(ks)
        ints = [p << (k - kp) for (p, _), kp in zip(ratios, ks)]
        copies = pdf["copies"].tolist()
        return pd.DataFrame({
            "tag": pdf["tag"].iloc[:1], "batch_us": pdf["batch_us"].iloc[:1], "n": [sum(copies)], "k": [k],
            "s": [str(sum(c * x for c, x in zip(copies, ints)))], "q": [str(sum(c * x * x for c, x in zip(copies, ints)))],
        })

    def total(pdf: pd.DataFrame) -> pd.DataFrame:
        k = int(pdf["k"].max())
        s = sum(int(v) << (k - int(kp)) for v, kp in zip(pdf["s"], pdf["k"]))
        q = sum(int(v) << (2 * (k - int(kp))) for v, kp in zip(pdf["q"], pdf["k"]))
        return pd.DataFrame({
            "tag": pdf["tag"].iloc[:1], "batch_us": pdf["batch_us"].iloc[:1],
            "n": [int(pdf["n"].sum())], "k": [k], "s": [str(s)], "q": [str(q)],
        })

    def flags(batches):
        for pdf in batches:
            ratios, ks = scaled(pdf["value"].tolist())
            f0, f1, f2 = [], [], []
            for (p, _), kp, n, k, s, q in zip(ratios, ks, pdf["n"], pdf["k"], pdf["s"], pdf["q"]):
                s, q, n = int(s), int(q), int(n)
                d = n * (p << (int(k) - kp)) - s
                disc = n * q - s * s
                f0.append(1 if d > 0 else 0)
                f1.append(1 if d > 0 and d * d > disc else 0)
                f2.append(1 if d > 0 and d * d > 4 * disc else 0)
            out = pdf.drop(columns=["n", "k", "s", "q"])
            out["above_mean"], out["above_1sd"], out["above_2sd"] = f0, f1, f2
            yield out

    return partial, total, flags


# Distinct values of one batch are summed in up to this many slices before the totals are merged,
# so a hot tag's batch is spread over tasks.
EXACT_SLICES = 64


def _exact_flags(near: DataFrame, readings: DataFrame, *, batch_ms: int) -> DataFrame:
    """Exact flags of the ``near`` readings (``tag``, ``batch_us``, ``value``, ...).

    The exact sums are taken over every reading of the batches that hold a
    near reading (a semi-join against their few keys). Only their distinct
    values reach Python, with the number of copies of each, so a sensor stuck
    on a few values costs little; they are summed in slices, so that no batch
    is summed in one task.
    """
    partial, total, flags = _exact_steps()
    sums = "tag string, batch_us bigint, n bigint, k int, s string, q string"
    keys = near.select("tag", "batch_us").distinct()
    members = readings.withColumn("batch_us", floor_to(micros("ts"), batch_ms * 1000)) \
        .join(keys, ["tag", "batch_us"], "left_semi")
    values = members.groupBy("tag", "batch_us", "value").agg(F.count("*").alias("copies"))
    sliced = values.withColumn("_slice", F.pmod(F.xxhash64("value"), F.lit(EXACT_SLICES)))
    parts = sliced.groupBy("tag", "batch_us", "_slice").applyInPandas(partial, schema=sums)
    totals = parts.groupBy("tag", "batch_us").applyInPandas(total, schema=sums)
    joined = near.join(totals, ["tag", "batch_us"], "inner")
    schema = T.StructType([f for f in joined.schema.fields if f.name not in ("n", "k", "s", "q")]
                          + [T.StructField(name, T.IntegerType(), False) for name in FLAG_COLUMNS])
    return joined.mapInPandas(flags, schema=schema)


def _margins():
    """Per flag: the float margin to its threshold; and the batch's constant and two-reading cases."""
    margin = F.col("value") - F.col("batch_mean")
    constant = F.col("batch_max") == F.col("batch_min")
    # Two unequal readings: the larger is above the mean and exactly at mean + 1 sd.
    pair = (F.col("batch_count") == 2) & ~constant
    return [margin - F.lit(float(k)) * F.col("batch_stdev") for k in range(3)], constant, pair


def with_near(b: DataFrame) -> DataFrame:
    """Add ``_near``: the reading lies within rounding distance of a threshold the rules do not settle."""
    margins, constant, pair = _margins()
    tol = F.lit(BORDER_TOLERANCE) * F.greatest(F.abs(F.col("batch_max")), F.abs(F.col("batch_min")))
    near = F.lit(False)
    for m in margins:
        near = near | (~constant & ~pair & (F.abs(m) <= tol))
    return b.withColumn("_near", near)


def deviation_flags(readings: DataFrame, *, batch_ms: int = settings.BATCH_MS,
                    keep: tuple[str, ...] = ("timestamp",)) -> DataFrame:
    """Each reading with ``batch_start`` and its three 0/1 flags.

    ``keep`` names extra reading columns to carry through (``ts`` is always
    kept). A reading whose float margin to every threshold exceeds the
    rounding tolerance keeps the float answer; only the readings within that
    distance of a threshold are re-decided exactly.
    """
    margins, constant, pair = _margins()
    flags = []
    for k, (m, name) in enumerate(zip(margins, FLAG_COLUMNS)):
        pair_flag = (F.col("value") == F.col("batch_max")).cast("int") if k == 0 else F.lit(0)
        flags.append(
            F.when(constant, F.lit(0)).when(pair, pair_flag).when(m > 0, F.lit(1)).otherwise(F.lit(0)).alias(name)
        )
    cols = list(dict.fromkeys(["tag", *keep, "ts", "value", "batch_us", "batch_start"]))
    b = with_near(with_batch_stats(readings, batch_ms=batch_ms))
    sure = b.where(~F.col("_near")).select(*cols, *flags)
    near = b.where("_near").select(*cols)
    return sure.unionByName(_exact_flags(near, readings, batch_ms=batch_ms)).drop("batch_us")


def deviation_counts(readings: DataFrame, *, batch_ms: int = settings.BATCH_MS,
                     size_ms: int = settings.STATS_WINDOW_MS,
                     slide_ms: int = settings.STATS_SLIDE_MS) -> DataFrame:
    """Per tag and sliding window, the sums of the three flags; all-zero rows stay.

    Flags are first summed per tag and slide bucket, so the window step moves
    one small row per bucket instead of one per reading.
    """
    f = deviation_flags(readings, batch_ms=batch_ms, keep=())
    per_bucket = (
        f.groupBy("tag", floor_to(micros("ts"), slide_ms * 1000).alias("bucket_us"))
        .agg(*[F.sum(c).alias(c) for c in FLAG_COLUMNS])
    )
    w = merged_windows(per_bucket, size_ms, slide_ms, lambda dealt: running_sums(dealt, FLAG_COLUMNS), FLAG_COLUMNS)
    return with_window_bounds(w, size_ms).select(
        "tag", "window_start", "window_end", *[both(name).alias(name) for name in FLAG_COLUMNS])
