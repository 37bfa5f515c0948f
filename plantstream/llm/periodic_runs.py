"""Passages that repeat themselves word for word, such as looping logs or stuck generators.

A run is a longest stretch of words in which every word equals the one a period before. Candidates
come from a harmonic grid: a run that repeats often enough covers several successive multiples of its
period, where words must agree. How far a candidate reaches is asked of a grammar built by
recompression. Its steps replace, in turn, repeats of one symbol and pairs of neighbours by new
symbols. Equal stretches get equal symbols, so a comparison climbs to ever larger ones and comes down
where they differ.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantstream.llm.batches import with_text_columns
from plantstream.llm.words import hashed, mixed, words_of

#: A run has at least so many words and holds its period at least so often.
MIN_WORDS, MIN_REPEATS = 6, 4
RUNS = "array<struct<start:long,length:long,period:long>>"


@dataclass
class Level:
    """A row of symbols. Place k of the row above stands for places starts[k] to starts[k + 1] of this one."""

    symbols: np.ndarray
    parents: np.ndarray
    starts: np.ndarray
    repeats: bool

    def mirrored(self) -> Level:
        return Level(self.symbols[::-1], len(self.starts) - 2 - self.parents[::-1],
                     len(self.symbols) - self.starts[::-1], self.repeats)


def recompress(symbols: np.ndarray) -> list[Level]:
    """The levels of a grammar for the symbols, up to one where no symbol occurs twice."""
    names, symbols = np.unique(symbols, return_inverse=True)
    levels: list[Level] = []
    while len(names) < len(symbols):
        size, same = len(symbols), symbols[1:] == symbols[:-1]
        repeats = bool(same.any())
        if repeats:
            inner = np.r_[False, same]
        else:
            # Each symbol is a left or a right one, by chance anew at every level.
            left = mixed(symbols.astype(np.uint64) + np.uint64(len(levels) << 40)) & np.uint64(1) == 0
            inner = np.r_[False, left[:-1] & ~left[1:]]
        starts = np.flatnonzero(~inner)
        ends = np.r_[starts[1:], size]
        rest = ends - starts if repeats else np.where(ends - starts == 2, symbols[ends - 1] + 1, 0)
        levels.append(Level(symbols, np.cumsum(~inner) - 1, np.r_[starts, size], repeats))
        names, symbols = np.unique(symbols[starts] * (size + 1) + rest, return_inverse=True)
    top = np.arange(len(symbols))
    return [*levels, Level(symbols, top, np.r_[top, len(top)], False)]


def common_lengths(levels: list[Level], x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """How many places are equal from x[i] and y[i] on. They differ, and the last symbol of all is unique."""
    a, b = x.copy(), y.copy()

    def advance(level: Level, which: np.ndarray) -> None:
        if level.repeats:
            left = [level.starts[level.parents[place[which]] + 1] - place[which] for place in (a, b)]
            step = np.minimum(*left)
        else:
            step = 1
        a[which] += step
        b[which] += step

    climbing, turned = np.arange(len(x)), np.zeros(len(x), np.int64)
    for depth, level in enumerate(levels):
        turned[climbing] = depth
        moving = climbing
        while len(moving):
            begin = [level.starts[level.parents[place[moving]]] == place[moving] for place in (a, b)]
            moving = moving[(level.symbols[a[moving]] == level.symbols[b[moving]]) & ~(begin[0] & begin[1])]
            advance(level, moving)
        if depth + 1 == len(levels):
            break
        above = levels[depth + 1].symbols
        up = [level.parents[place[climbing]] for place in (a, b)]
        begin = [level.starts[parent] == place[climbing] for parent, place in zip(up, (a, b))]
        alike = begin[0] & begin[1] & (above[up[0]] == above[up[1]])
        climbing = climbing[alike]
        a[climbing], b[climbing] = up[0][alike], up[1][alike]
    for depth in reversed(range(len(levels))):
        level, here = levels[depth], np.flatnonzero(turned >= depth)
        moving = here
        while len(moving := moving[level.symbols[a[moving]] == level.symbols[b[moving]]]):
            advance(level, moving)
        if depth:
            a[here], b[here] = levels[depth - 1].starts[a[here]], levels[depth - 1].starts[b[here]]
    return a - x


def candidates(symbols: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(period, place) such that each run is met: the words at place and a period later are equal.

    A run of r periods agrees with itself at r - 1 successive multiples of its period or more, of which
    one is also a multiple of r - 1 periods.
    """
    periods, places, apart = [], [], MIN_REPEATS - 1
    for period in range(1, longest // MIN_REPEATS + 1):
        grid = symbols[::period]
        same = grid[1:] == grid[:-1]
        if len(same) < apart:
            break
        row = same[apart - 1 :].copy()
        for k in range(apart - 1):
            row &= same[k : len(same) - apart + 1 + k]
        begin = np.flatnonzero(row)
        if len(begin):
            place = np.unique(-(-begin // apart) * apart) * period
            periods.append(np.full(len(place), period))
            places.append(place)
    if not periods:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(periods), np.concatenate(places)


def find_runs(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Rows (text, start, length, period) of all runs, in this order; text i has symbols first[i] to first[i + 1]."""
    counts = np.diff(first)
    # A symbol of its own before, between and behind the texts.
    places = np.arange(len(symbols)) + np.repeat(np.arange(len(counts)), counts) + 1
    size = len(symbols) + len(counts) + 1
    line, text = np.arange(size) + size, np.zeros(size, np.int64)
    line[places] = np.unique(symbols, return_inverse=True)[1]
    text[first[1:-1] + np.arange(2, len(first))] = 1
    text = np.cumsum(text)
    period, place = candidates(line, int(counts.max(initial=0)))
    if not len(period):
        return np.zeros((0, 4), np.int64)

    # Only texts with candidates get a grammar; each keeps the unique symbol at its end.
    chosen = np.zeros(len(counts), bool)
    chosen[text[place]] = True
    kept = chosen[text]
    kept[0] = True
    to_short, to_long = np.cumsum(kept) - 1, np.flatnonzero(kept)
    levels = recompress(line[kept])
    last = len(to_long) - 1
    x, y = to_short[place], to_short[place + period]
    after = common_lengths(levels, x, y)
    before = common_lengths([level.mirrored() for level in levels], last - x, last - y) - 1
    length = before + after + period
    long = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
    start, length, period = to_long[(x - before)[long]], length[long], period[long]
    # Multiples of a run's period find the same stretch again.
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    new = np.r_[True, (np.diff(start) != 0) | (np.diff(length) != 0)][: len(start)]
    found = np.stack([text[start], start - first[text[start]] - text[start] - 1, length, period], axis=1)[new]
    return found[np.lexsort((found[:, 3], found[:, 1], found[:, 0]))]


def mark_runs(docs: DataFrame, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """docs with runs (start, length and period in words, by start and period) and collapsed, the text without them.

    Words are separated by blanks and ASCII control spaces, and told apart by a 64-bit hash. collapsed keeps
    the first period of each run and joins words by one blank. A null or empty text has no runs and
    collapses to an empty one. Columns of the same names are replaced; keep names the input columns to
    return, all by default. An empty table gives no rows.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        column = batch.column(text_column)
        words = words_of(column)
        runs = find_runs(hashed(words), words.first)
        dropped = np.zeros(len(words.starts) + 1, np.int64)
        begin = words.first[runs[:, 0]] + runs[:, 1]
        np.add.at(dropped, begin + runs[:, 3], 1)
        np.add.at(dropped, begin + runs[:, 2], -1)
        stays = np.cumsum(dropped)[:-1] == 0
        collapsed = []
        for text, first, last in zip(column.to_pylist(), words.first, words.first[1:]):
            # bytes.split knows the same separators.
            parts = (text or "").encode().split()
            if not stays[first:last].all():
                parts = [parts[k] for k in np.flatnonzero(stays[first:last])]
            collapsed.append(b" ".join(parts))
        offsets = np.searchsorted(runs[:, 0], np.arange(len(column) + 1)).astype(np.int32)
        fields = [pa.array(runs[:, k]) for k in (1, 2, 3)]
        structs = pa.StructArray.from_arrays(fields, names=["start", "length", "period"])
        return {
            "runs": pa.ListArray.from_arrays(pa.array(offsets), structs),
            "collapsed": pa.array(collapsed, pa.binary()).cast(pa.string()),
        }

    return with_text_columns(docs, text_column, f"runs {RUNS}, collapsed string", compute, keep)


def run_digests() -> list[Column]:
    """Of the columns of mark_runs: the number of runs, the longest one, and digests of all and of what is left."""
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", *[
        run[name].cast("string") for name in ("start", "length", "period")]), F.lit("\n")))
    return [
        F.size("runs").cast("long").alias("n_runs"),
        (-longest["start"]).alias("start"), longest["length"].alias("length"), (-longest["period"]).alias("period"),
        F.floor(1000 * longest["length"] / -longest["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ]
