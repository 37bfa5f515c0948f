"""Near duplicates by SimHash fingerprints, linked through a Gray-order hierarchical index.

Fingerprints that differ in at most d bits agree on one of d + 1 fixed groups of bits, so each
fingerprint meets its neighbours in one of d + 1 partitionings. There they are sorted by their rank
in the Gray code, which brings similar ones together, and the bits that a run of them shares are
factored out into a node above. A search adds up the differences from the top and drops a node with
all below it once they exceed d.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.llm.batches import checkpointed, with_text_columns
from plantstream.llm.components import components
from plantstream.sources.tables import read_table

SHINGLE_WORDS, MAX_BITS = 3, 2
FANOUT = 8
_HASH = partial(xxhash.xxh64_intdigest, seed=42)


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The bits that are set in over half the hashes of the text's shingles; zero without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [words[k:] for k in range(min(shingle_words, len(words)))]
    hashes = np.fromiter(map(_HASH, map(b" ".join, zip(*runs))), ">u8")
    counts = np.zeros(64, np.int64)
    for first in range(0, len(hashes), 1 << 16):
        block = hashes[first : first + (1 << 16)]
        counts += np.unpackbits(block.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """The position of each bit pattern in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        prints = prints ^ (prints >> np.uint64(shift))
    return prints


class GrayIndex:
    """Distinct fingerprints in Gray order under nodes that hold the bits all below them share."""

    def __init__(self, prints: np.ndarray):
        self.prints = prints[np.argsort(gray_rank(prints))]
        every = every_or = self.prints
        levels = [(every, every_or)]
        while len(every) > FANOUT:
            cuts = np.arange(0, len(every), FANOUT)
            every, every_or = np.bitwise_and.reduceat(every, cuts), np.bitwise_or.reduceat(every_or, cuts)
            levels.append((every, every_or))
        self.levels = levels[::-1]

    def search(self, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, position) of fingerprints at most so many bits apart."""
        top = len(self.levels[0][0])
        query, node = np.repeat(np.arange(len(queries)), top), np.tile(np.arange(top), len(queries))
        apart, above = np.zeros(len(query), np.int64), np.zeros(len(query), np.uint64)
        for depth, (every, every_or) in enumerate(self.levels):
            if depth:
                child = node[:, None] * FANOUT + np.arange(FANOUT)
                there = child < len(every)
                query = np.broadcast_to(query[:, None], child.shape)[there]
                apart = np.broadcast_to(apart[:, None], child.shape)[there]
                above = np.broadcast_to(above[:, None], child.shape)[there]
                node = child[there]
            shared = ~(every[node] ^ every_or[node])
            apart = apart + np.bitwise_count((queries[query] ^ every[node]) & shared & ~above)
            near = apart <= most
            query, node, apart, above = query[near], node[near], apart[near], shared[near]
        return query, node


def hang(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The roots of all nodes, once a[i] and b[i] have been joined."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(after := root[root], root):
            root = after
    return root


def _linked(prints: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Each fingerprint that has neighbours with the root of its component among these."""
    index = GrayIndex(prints)
    root = np.arange(len(prints))
    for first in range(0, len(prints), 1024):
        query, near = index.search(index.prints[first : first + 1024], most)
        root = hang(root, query + first, near)
    moved = root != np.arange(len(root))
    return index.prints[moved], index.prints[root[moved]]


def near_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints at most so many bits apart.

    A group gives a link from each member to its root, not all pairs.
    """
    edges = np.linspace(0, 64, max_bits + 2).astype(int)
    bits = [(int(low), (1 << int(high - low)) - 1) for low, high in zip(edges, edges[1:])]
    blocks = F.array(*[
        F.struct(F.lit(k).alias("block"), F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit(mask)).alias("part"))
        for k, (low, mask) in enumerate(bits)
    ])
    dealt = prints.select("fingerprint", F.explode(blocks).alias("at")).select("fingerprint", "at.*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        value, block, part = (column.to_numpy() for column in pa.Table.from_batches(held).columns)
        order = np.lexsort((part, block))
        value, block, part = value[order].view(np.uint64), block[order], part[order]
        new = np.flatnonzero((np.diff(block) != 0) | (np.diff(part) != 0)) + 1
        starts, ends = np.r_[0, new], np.r_[new, len(value)]
        for first, last in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
            a, b = _linked(value[first:last], max_bits)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return dealt.repartition("block", "part").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(id, fingerprint, component_id) for each row.

    component_id is the smallest id that is reachable over links between fingerprints at most
    max_bits apart. Null and empty texts have fingerprint zero, which links like any other; rows
    that repeat an id each come back. Null ids are passed over, so component_id is null only where
    no id is reachable. An empty table gives no rows.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        found = [fingerprint(text, shingle_words) for text in batch.column(text_column).to_pylist()]
        return {"fingerprint": pa.array(np.array(found, np.uint64).view(np.int64))}

    rows = checkpointed(
        with_text_columns(docs.select(id_column, text_column), text_column, "fingerprint long", compute, [id_column]))
    first = rows.groupBy("fingerprint").agg(F.min(id_column).alias("first"))
    roots = components(near_prints(first.select("fingerprint"), max_bits))
    joined = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint")
    lowest = joined.groupBy("root").agg(F.min("first").alias("component_id"))
    linked = roots.join(lowest, "root").select(F.col("node").alias("fingerprint"), "component_id")
    own = first.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first").alias("component_id"))
    return rows.join(own, "fingerprint").select(id_column, "fingerprint", "component_id")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of each document and the group of near duplicates it belongs to."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
