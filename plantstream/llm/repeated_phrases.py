"""Removing passages that repeat across documents, located by sharded Aho-Corasick automata.

Documents are dealt into shards. Each shard lists its distinct windows of words by hash, and partitions
of the hash space tell every shard which of them start in a smaller document of another one. From
these confirmed windows, which two hashes of 80 bits in all identify between shards, and those that repeat within the shard, each shard compiles an automaton whose
letters are words, and streams its documents through it. Within a shard, words are compared. So a document passes one automaton only, which
holds no more than its shard, and a window that all documents share is sent once per shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from plantstream.llm.batches import shared_folder, sliced
from plantstream.llm.words import NOT_SPACE, Words, hashed, mixed, phrases, words_of
from plantstream.sources.tables import read_table

WINDOW_WORDS = 13
#: Words of a window that an automaton holds; where they occur, the others are compared.
OPENING_WORDS = 4
#: Bytes of text in a shard, unless one document has more, and shards for each part of the hash space.
SHARD_BYTES, SHARDS_PER_PART = 2 << 20, 4
#: Stands for a null id, which comes after all others.
NO_ID = (1 << 63) - 1


def _small(values: np.ndarray) -> bytes:
    """64-bit values compressed by their bytes of equal weight."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _values(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


class Shard:
    """The windows of a shard's documents; a window is known by the number of its hash among them."""

    def __init__(self, block: bytes, size: int):
        with pa.ipc.open_stream(zstandard.decompress(block)) as stream:
            self.docs = stream.read_next_batch()
        self.size = size
        self.words = words_of(self.docs.column(1), NOT_SPACE)
        self.hashes = hashed(self.words)
        text = self.words.texts()
        grams = phrases(self.hashes, size)
        self.start = np.flatnonzero(text[: len(grams)] == text[size - 1 :][: len(grams)])
        self.doc = self.docs.column(0).cast(pa.int64()).fill_null(NO_ID).to_numpy()[text[self.start]]
        order = np.lexsort((self.doc, grams[self.start]))
        ordered = grams[self.start][order]
        new = np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)]
        self.distinct, self.first, self.sample = ordered[new], self.doc[order][new], self.start[order][new]
        self.window = np.empty(len(order), np.int64)
        self.window[order] = np.cumsum(new) - 1

    def parts(self, count: int) -> np.ndarray:
        """Where each part of the hash space begins among the distinct windows."""
        edges = np.arange(1, count, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // count)
        return np.concatenate([[0], np.searchsorted(self.distinct, edges), [len(self.distinct)]])

    def checks(self) -> np.ndarray:
        """16 bits of another hash of each distinct window, which tell windows apart whose first hash is the same."""
        return phrases(mixed(~self.hashes), self.size)[self.sample].astype(np.uint16)

    def repeated(self, elsewhere: np.ndarray) -> np.ndarray:
        """True for each word under a window that also starts in a smaller document.

        elsewhere tells this of each distinct window for other shards.
        """
        import ahocorasick

        covered = np.zeros(len(self.hashes) + 1, np.int64)
        again = np.zeros(len(self.distinct), bool)
        again[self.window[self.doc > self.first[self.window]]] = True
        wanted = again | elsewhere
        if not wanted.any():
            return covered[:-1] > 0
        # Each distinct word is two letters from alphabets of their own, so that nodes have few branches.
        names, word = np.unique(self.hashes, return_inverse=True)
        base = int(len(names) ** 0.5) + 1
        text = np.column_stack([word // base + 1, word % base + base + 2]).astype("<u4").tobytes().decode("utf-32-le")
        place = np.empty(len(self.distinct), np.int64)
        place[self.window] = self.start
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        length = 2 * min(self.size, OPENING_WORDS)
        for first in (2 * place[wanted]).tolist():
            automaton.add_word(text[first : first + length])
        automaton.make_automaton()
        start = np.fromiter((last for last, _ in automaton.iter(text)), np.int64) // 2 - length // 2 + 1
        # Openings that run over the end of a document, or go on in other words, are none.
        at = np.searchsorted(self.start, start)
        at = at[(at < len(self.start)) & (self.start[np.minimum(at, len(self.start) - 1)] == start)]
        at = at[wanted[self.window[at]]]
        start, number = self.start[at], self.window[at]
        same = np.ones(len(at), bool)
        for k in range(self.size):
            same &= word[start + k] == word[place[number] + k]
        start, number, at = start[same], number[same], at[same]
        later = elsewhere[number] | (self.doc[at] > self.first[number])
        np.add.at(covered, start[later], 1)
        np.add.at(covered, start[later] + self.size, -1)
        return np.cumsum(covered[:-1]) > 0


def later_windows(table: pa.Table) -> pa.Table:
    """For each shard's windows in a part of the hash space, whether they also start in a smaller document of another shard."""
    windows, first = ([_values(one) for one in table.column(name).to_pylist()] for name in ("windows", "first"))
    checks = np.frombuffer(b"".join(table.column("checks").to_pylist()), np.uint16)
    ends = np.cumsum([len(one) for one in windows])[:-1]
    windows, first = np.concatenate(windows), np.concatenate(first).view(np.int64)
    order = np.lexsort((first, checks, windows))
    ordered, check = windows[order], checks[order]
    new = np.append(True, (ordered[1:] != ordered[:-1]) | (check[1:] != check[:-1]))
    later = np.empty(len(order), bool)
    later[order] = first[order] > first[order][new][np.cumsum(new) - 1]
    return pa.table({
        "shard": table.column("shard"), "part": table.column("part"),
        "later": pa.array([np.packbits(one).tobytes() for one in np.split(later, ends)], pa.binary())})


def _kept(words: Words, removed: np.ndarray) -> list[str]:
    """The words of each text that stay, joined by blanks."""
    out = []
    for first, last in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if first == last:
            out.append("")
            continue
        gone = removed[first:last]
        text = words.data[words.starts[first] : words.ends[last - 1]].tobytes().split()
        out.append(b" ".join(text if not gone.any() else [word for word, x in zip(text, gone.tolist()) if not x]).decode())
    return out


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window_words: int = WINDOW_WORDS
) -> DataFrame:
    """(id, n_words, n_removed, kept) for each document: kept is its text without repeated passages.

    Words end at ASCII white space. A word goes if a window of window_words words over it also starts
    in a document with a smaller id; windows are judged on the texts as given. Ids are integers. Null
    and empty texts have no words; rows that repeat an id count as one document, but each comes back.
    So do rows with a null id, which counts as greater than all others.
    """
    spark = docs.sparkSession
    path = f"{shared_folder(spark)}/shards-{uuid.uuid4().hex}"
    kind = docs.schema[id_column].dataType

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in sliced(batch, text_column, SHARD_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema) as stream:
                    stream.write_batch(part)
                yield pa.RecordBatch.from_arrays([pa.array([shard]), pa.array([zstandard.compress(sink.getvalue(), 3)], pa.binary())], ["shard", "block"])
                shard += 1

    docs.select(id_column, text_column).mapInArrow(deal, "shard long, block binary").write.option(
        "compression", "uncompressed").parquet(path)
    shards = spark.read.parquet(path)
    parts = max(1, shards.count() // SHARDS_PER_PART)

    def tell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, block in zip(*(column.to_pylist() for column in batch.columns)):
                shard = Shard(block, window_words)
                cuts, checks = shard.parts(parts), shard.checks()
                full = np.flatnonzero(np.diff(cuts)).tolist()
                ends = [(cuts[k], cuts[k + 1]) for k in full]
                yield pa.RecordBatch.from_arrays([
                    pa.array(full, pa.int32()), pa.array([number] * len(full), pa.int64()),
                    pa.array([_small(shard.distinct[a:b]) for a, b in ends], pa.binary()),
                    pa.array([_small(shard.first[a:b].astype(np.int64)) for a, b in ends], pa.binary()),
                    pa.array([checks[a:b].tobytes() for a, b in ends], pa.binary()),
                ], ["part", "shard", "windows", "first", "checks"])

    told = shards.mapInArrow(tell, "part int, shard long, windows binary, first binary, checks binary")
    answers = told.groupBy("part").applyInArrow(later_windows, "shard long, part int, later binary").groupBy("shard").agg(
        F.sort_array(F.collect_list(F.struct("part", "later"))).alias("answers"))
    schema = StructType([StructField("id", kind), *StructType.fromDDL("n_words long, n_removed long, kept string")])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, answers in zip(batch.column("block"), batch.column("answers").to_pylist()):
                shard = Shard(block.as_py(), window_words)
                cuts, elsewhere = shard.parts(parts), np.zeros(len(shard.distinct), bool)
                for answer in answers or []:
                    a, b = cuts[answer["part"]], cuts[answer["part"] + 1]
                    elsewhere[a:b] = np.unpackbits(np.frombuffer(answer["later"], np.uint8), count=b - a)
                removed = shard.repeated(elsewhere)
                total = np.append(0, np.cumsum(removed))[shard.words.first]
                yield pa.RecordBatch.from_arrays([
                    shard.docs.column(0), pa.array(shard.words.counts(), pa.int64()), pa.array(np.diff(total), pa.int64()),
                    pa.array(_kept(shard.words, removed), pa.string())], schema.names)

    return shards.join(answers, "shard", "left").select("block", "answers").mapInArrow(remove, schema).withColumnRenamed("id", id_column)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats smaller ones, and a digest of the rest."""
    return remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
