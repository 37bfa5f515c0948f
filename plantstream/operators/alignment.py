"""Correlation of sensors that are read at different times, lined up on common instants.

An instant is the end of each UTC minute in which any tag has a reading. There a tag has the value of its
latest reading before it, and none before its first reading. Every pair of tags is correlated over the
instants at which both have a value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantstream.functions.timecols import floor_to
from plantstream.operators.readings import finite

MINUTE_MS = 60_000
#: Instants and tags that one task holds at a time, as a block of the table of all values.
BLOCK_INSTANTS, BLOCK_TAGS = 4096, 200

_PARTS = "tag_i string, tag_j string, n double, mean_i double, mean_j double, c_ii double, c_jj double, c_ij double"


def _held_values(readings: DataFrame) -> DataFrame:
    """``(tag, value, pos, until, first, settled)``: each value and the numbered instants that it holds for.

    Values are scaled to the tag's range. ``first`` is the tag's first instant, ``settled`` the one from
    which its value no longer changes. One task numbers the instants: a row a minute, whatever the tags.
    """
    latest = readings.where(finite("value")).groupBy(
        "tag", (floor_to(F.col("timestamp"), MINUTE_MS) + MINUTE_MS).alias("instant"),
    ).agg(F.max(F.struct("timestamp", "value"))["value"].alias("value"))
    numbers = latest.select("instant").distinct().select(
        "instant", (F.row_number().over(Window.orderBy("instant")) - 1).alias("pos"))
    end = latest.select(F.count_distinct("instant")).first()[0]
    tag = Window.partitionBy("tag")
    in_order = tag.orderBy("pos")
    lo, hi = F.min("value").over(tag), F.max("value").over(tag)
    before = F.lag("value").over(in_order)
    changes = F.when(before.isNull() | (before != F.col("value")), F.col("pos"))
    return latest.join(numbers, "instant").select(
        "tag", F.when(hi > lo, (F.col("value") - lo) / (hi - lo)).otherwise(0.0).alias("value"), "pos",
        F.lead("pos", 1, end).over(in_order).alias("until"), F.min("pos").over(tag).alias("first"), changes.alias("change"),
    ).withColumn("settled", F.max("change").over(tag)).drop("change")


def _block_moments(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """Count, means and centred sums of products of every pair of tags within a block of instants."""
    start = key[0] * BLOCK_INSTANTS

    def grid(side: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        tags, row = np.unique(side["tag"].to_numpy(str), return_inverse=True)
        values = np.full((len(tags), BLOCK_INSTANTS), np.nan)
        for r, a, b, v in zip(row, (side["pos"] - start).clip(lower=0), side["until"] - start, side["value"]):
            values[r, a:b] = v
        centre = np.nanmean(values, axis=1)
        there = ~np.isnan(values)
        return tags, centre, np.where(there, values - centre[:, None], 0.0), there.astype(float)

    tag_i, centre_i, x, in_x = grid(rows[rows["is_i"]])
    tag_j, centre_j, y, in_y = grid(rows[~rows["is_i"]])
    n, sum_x, sum_y = in_x @ in_y.T, x @ in_y.T, in_x @ y.T
    i, j = np.nonzero(n)
    n, sum_x, sum_y = n[i, j], sum_x[i, j], sum_y[i, j]
    return pd.DataFrame({
        "tag_i": tag_i[i], "tag_j": tag_j[j], "n": n, "mean_i": centre_i[i] + sum_x / n, "mean_j": centre_j[j] + sum_y / n,
        "c_ii": ((x * x) @ in_y.T)[i, j] - sum_x * sum_x / n, "c_jj": (in_x @ (y * y).T)[i, j] - sum_y * sum_y / n,
        "c_ij": (x @ y.T)[i, j] - sum_x * sum_y / n,
    })


def aligned_correlation(readings: DataFrame) -> DataFrame:
    """``(tag_i, tag_j, instants, corr)`` for every ordered pair of tags in ``(tag, timestamp, value)``.

    A tag's correlation with itself is 1.0. Others are NULL where either tag is constant over the common
    instants or these are fewer than two.
    """
    held = _held_values(readings)
    ends = held.groupBy("tag").agg(F.first("first").alias("first"), F.first("settled").alias("settled"))
    blocks = -(-ends.count() // BLOCK_TAGS)
    own = F.pmod(F.xxhash64("tag"), F.lit(blocks))
    others = F.sequence(F.lit(0), F.lit(max(blocks - 1, 0)))
    sides = F.flatten(F.transform(others, lambda k: F.array(
        F.struct(own.cast("int").alias("block_i"), k.alias("block_j"), F.lit(True).alias("is_i")),
        F.struct(k.alias("block_i"), own.cast("int").alias("block_j"), F.lit(False).alias("is_i")))))
    stretches = F.sequence(F.floor(F.col("pos") / BLOCK_INSTANTS), F.floor((F.col("until") - 1) / BLOCK_INSTANTS))
    dealt = held.select("tag", "value", "pos", "until", F.explode(stretches).alias("stretch")).select(
        "tag", "value", "pos", "until", "stretch", F.inline(sides))
    parts = dealt.groupBy("stretch", "block_i", "block_j").applyInPandas(_block_moments, _PARTS)

    pairs = parts.groupBy("tag_i", "tag_j").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("n", "mean_i", "mean_j", "c_ii", "c_jj", "c_ij")).alias("parts"))

    def mean(side: str) -> F.Column:
        return F.aggregate("parts", F.lit(0.0), lambda acc, x: acc + x["n"] * x[f"mean_{side}"]) / F.col("n")

    pairs = pairs.withColumns({"mean_i": mean("i"), "mean_j": mean("j")})

    def moment(a: str, b: str) -> F.Column:
        return F.aggregate("parts", F.lit(0.0), lambda acc, x: acc + x[f"c_{a}{b}"] + x["n"] * (
            x[f"mean_{a}"] - F.col(f"mean_{a}")) * (x[f"mean_{b}"] - F.col(f"mean_{b}")))

    for side in "ij":
        pairs = pairs.join(ends.select(*[F.col(c).alias(f"{c}_{side}") for c in ends.columns]), f"tag_{side}")
    both = F.greatest("first_i", "first_j")
    constant = (F.col("settled_i") <= both) | (F.col("settled_j") <= both)
    corr = F.try_divide(moment("i", "j"), F.sqrt(moment("i", "i")) * F.sqrt(moment("j", "j")))
    return pairs.select(
        "tag_i", "tag_j", F.col("n").cast("bigint").alias("instants"),
        F.when(F.col("tag_i") == F.col("tag_j"), 1.0).when(~constant, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("corr"))
