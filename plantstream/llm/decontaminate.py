"""Benchmark passages in documents by Wu-Manber search over words.

Every benchmark text gives windows of consecutive words. A table tells, for each block of two words,
how far the search may jump ahead because no window can end sooner; where it may not jump, the block
selects the windows that end with it, and the words themselves are compared.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.llm.batches import checkpointed, with_text_columns
from plantstream.llm.words import ALPHANUMERIC, Words, hashed, mixed, words_of
from plantstream.sources.tables import read_table

WINDOW_WORDS = 13
#: Documents of which at least one word in so many is part of a benchmark passage are contaminated.
ONE_WORD_IN = 20
#: Windows that are searched for, and so sent to the executors, at once.
BLOCK_WINDOWS = 100_000
#: Window starts that one lane of the search covers.
LANE = 256
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def _blocks(hashes: np.ndarray) -> np.ndarray:
    """A hash of each word and the one before it."""
    return mixed(np.append(np.uint64(0), hashes[:-1]) * np.uint64(0x9E3779B97F4A7C15) + hashes)


class WindowSearch:
    """Wu-Manber tables for distinct windows of the same number of words."""

    def __init__(self, windows: list[tuple[bytes, list[int]]]):
        """windows: the words of each, joined by blanks, and the numbers of the items that hold it."""
        self.texts = [text for text, _ in windows]
        self.items = [items for _, items in windows]
        self.size = self.texts[0].count(b" ") + 1
        words = words_of(pa.array(self.texts, pa.binary()).cast(pa.string()), ALPHANUMERIC)
        hashes = hashed(words).reshape(-1, self.size)
        self.block = min(2, self.size)
        blocks = (_blocks(hashes.ravel()) if self.block == 2 else hashes.ravel()).reshape(hashes.shape)
        self.mask = np.uint64((1 << max(16, int(hashes.size * 8).bit_length())) - 1)
        self.shift = np.full(int(self.mask) + 1, self.size - self.block + 1, np.int64)
        for last in range(self.block - 1, self.size):
            np.minimum.at(self.shift, blocks[:, last] & self.mask, self.size - 1 - last)
        self.order = np.argsort(blocks[:, -1], kind="stable")
        self.suffix = blocks[self.order, -1]

    def occurrences(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the number of every window that occurs within a text."""
        blocks = _blocks(hashes) if self.block == 2 and len(hashes) else hashes
        begin, end = words.first[:-1] + self.size - 1, words.first[1:]
        lanes = np.maximum(0, -(-(end - begin) // LANE))
        place = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        at = np.repeat(begin, lanes) + place * LANE
        until = np.minimum(at + LANE, np.repeat(end, lanes))
        stops = []
        while len(at):
            jump = self.shift[blocks[at] & self.mask]
            stops.append(at[jump == 0])
            at = at + np.maximum(jump, 1)
            inside = at < until
            at, until = at[inside], until[inside]
        stop = np.concatenate(stops) if stops else np.zeros(0, np.int64)
        low, high = (np.searchsorted(self.suffix, blocks[stop], side) for side in ("left", "right"))
        count = high - low
        stop = np.repeat(stop, count)
        rank = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        window = self.order[rank]
        same = np.fromiter(map(self._same, [words] * len(stop), stop, window), bool, len(stop))
        return stop[same] - self.size + 1, window[same]

    def _same(self, words: Words, last: int, window: int) -> bool:
        text = words.data[words.starts[last - self.size + 1] : words.ends[last]].tobytes()
        return b" ".join(_WORD.findall(text)) == self.texts[window]


def _searches(benchmark: DataFrame, item: str, text: str, size: int) -> Iterator[tuple[list[str], list[WindowSearch], bool]]:
    """Item names and search tables for blocks of the benchmark, and whether the block is the last."""
    names: list[str] = []
    windows: dict[bytes, list[int]] = {}

    def block() -> tuple[list[str], list[WindowSearch]]:
        by_size = defaultdict(list)
        for window, items in windows.items():
            by_size[window.count(b" ")].append((window, items))
        return names, [WindowSearch(group) for group in by_size.values()]

    for name, words in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        found = _WORD.findall((words or "").encode().lower())
        if not found:
            continue
        for first in range(max(1, len(found) - size + 1)):
            held = windows.setdefault(b" ".join(found[first : first + size]), [])
            if not held or held[-1] != len(names):
                held.append(len(names))
        names.append(name or "")
        if len(windows) >= BLOCK_WINDOWS:
            yield *block(), False
            names, windows = [], {}
    yield *block(), True


def mark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text: str = "text",
    window_words: int = WINDOW_WORDS,
    keep: list[str] | None = None,
) -> DataFrame:
    """Each row with n_words, hit_spans (word ranges that passages cover, end excluded) and items.

    Words are runs of letters, digits and characters beyond ASCII, with A to Z lower-cased. A passage
    is window_words consecutive words of a benchmark text, or all of a shorter one; items lists the
    benchmark texts with such passages, sorted. Null and empty texts have no words and no hits, on
    either side; repeated rows are each marked. keep names the input columns to return, all by default.
    """
    kept = [c for c in keep or docs.columns if c.lower() not in ("n_words", "hit_spans", "items")]
    found = docs.select(*dict.fromkeys([*kept, text_column])).withColumns({
        "hit_spans": F.lit(None).cast("array<struct<first:int,last:int>>"), "items": F.lit(None).cast("array<string>")})
    spans = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))

    def computing(names: list[str], searches: list[WindowSearch]):
        def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
            words = words_of(batch.column(text_column), ALPHANUMERIC, lower=True)
            hashes = hashed(words)
            covered = np.zeros(len(hashes) + 1, np.int64)
            items: dict[int, set[str]] = defaultdict(set)
            for row, before in enumerate(batch.column("items").to_pylist()):
                if before:
                    items[row].update(before)
                    for span in batch.column("hit_spans")[row].as_py():
                        covered[words.first[row] + span["first"]] += 1
                        covered[words.first[row] + span["last"]] -= 1
            for search in searches:
                first, window = search.occurrences(words, hashes)
                np.add.at(covered, first, 1)
                np.add.at(covered, first + search.size, -1)
                rows = np.searchsorted(words.first, first, side="right") - 1
                for row, number in set(zip(rows.tolist(), window.tolist())):
                    items[row].update(names[k] for k in search.items[number])
            hit = np.append(False, np.cumsum(covered[:-1]) > 0)
            # A run of hit words ends with its text, though the next may begin with another.
            opens = np.flatnonzero(hit[1:] & (~hit[:-1] | np.isin(np.arange(len(hashes)), words.first)))
            closes = np.flatnonzero(hit[1:] & (~np.append(hit[2:], False) | np.isin(np.arange(1, len(hashes) + 1), words.first))) + 1
            rows = np.searchsorted(words.first, opens, side="right") - 1
            found: list[list[tuple[int, int]]] = [[] for _ in range(batch.num_rows)]
            for row, first, last in zip(rows.tolist(), (opens - words.first[rows]).tolist(), (closes - words.first[rows]).tolist()):
                found[row].append({"first": first, "last": last})
            return {
                "n_words": pa.array(words.counts(), pa.int64()),
                "hit_spans": pa.array(found, spans),
                "items": pa.array([sorted(items[row]) if row in items else [] for row in range(batch.num_rows)], pa.list_(pa.string())),
            }

        return compute

    schema = "n_words long, hit_spans array<struct<first:int,last:int>>, items array<string>"
    for names, searches, last in _searches(benchmark, item_column, item_text, window_words):
        held = kept if last else list(dict.fromkeys([*kept, text_column]))
        found = with_text_columns(found, text_column, schema, computing(names, searches), held)
        if not last:
            # The marks so far are written, so that the tables of one block at a time are in memory.
            found = checkpointed(found)
        del names, searches
    return found


def hit_words() -> F.Column:
    """The number of words under hit_spans."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])


def is_contaminated() -> F.Column:
    return (hit_words() > 0) & (ONE_WORD_IN * hit_words() >= F.col("n_words"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is benchmark text, of which items, and whether it is too much."""
    docs, benchmark = (read_table(spark, folder, name) for name in ("documents", "benchmark"))
    return mark_passages(docs, benchmark, keep=["doc_id"]).select(
        "doc_id", "n_words", hit_words().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
