"""Packing documents into training sequences of equal cost.

Attention costs grow with the square of a piece's length, all else with the length. Documents are
assigned in descending order to the sequence of lowest cost that still has room; what fits nowhere
whole is cut to fill the rest. Groups of documents are packed within tasks, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from plantstream.llm.batches import sliced
from plantstream.llm.encoding import encoder, tokenizer_file
from plantstream.sources.tables import read_table

SEQUENCE_TOKENS = 2048
#: Tokens that are packed together; at most one sequence's worth of them is padding.
GROUP_TOKENS = 1 << 20
#: Cost of a piece of n tokens: n + n * n / BALANCE.
BALANCE = 4096


def cost(tokens: int) -> float:
    return tokens + tokens * tokens / BALANCE


def packed(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int]]:
    """(document, start, length, sequence) of pieces that hold every token once.

    Sequences hold at most size tokens and are as few as can be.
    """
    pieces, rest, used = [], [], 0
    for doc, length in enumerate(lengths):
        for start in range(0, length - size + 1, size):
            pieces.append((doc, start, size, used))
            used += 1
        if length % size:
            rest.append((length % size, doc))
    count = -(-sum(length for length, _ in rest) // size)
    free, costs = np.full(count, size), np.zeros(count)

    def put(doc: int, start: int, length: int, to: int) -> None:
        pieces.append((doc, start, length, used + to))
        free[to] -= length
        costs[to] += cost(length)

    unplaced = []
    for length, doc in sorted(rest, key=lambda x: (-x[0], x[1])):
        to = int(np.argmin(np.where(free >= length, costs, np.inf)))
        if free[to] >= length:
            put(doc, lengths[doc] - length, length, to)
        else:
            unplaced.append((length, doc))
    for length, doc in unplaced:
        while length:
            to = int(np.argmax(free))
            part = min(length, int(free[to]))
            put(doc, lengths[doc] - length, part, to)
            length -= part
    return pieces


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Pieces of documents in sequences of at most size tokens.

    Each document is its token ids, without special tokens, and end_id; null counts as empty, so it
    is end_id alone. A piece has the document's id, start (its tokens before the piece), length, ids
    (little-endian unsigned 32-bit integers), doc_tokens, sequence_id and offset within the sequence.
    tokenizer is the path of a tokenizers file that every executor can read. Repeated rows are packed
    each; an empty table gives no rows.
    """
    last = np.array([end_id], "<u4").tobytes()
    schema = StructType([StructField("id", docs.schema[id_column].dataType)] + StructType.fromDDL(
        "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 40
        names: list[pa.Array] = []
        ids: list[bytes] = []
        held = 0

        def flush() -> pa.RecordBatch:
            nonlocal base, held
            pieces = sorted(packed([len(x) // 4 for x in ids], size), key=lambda piece: piece[3])
            doc, start, length, sequence = np.array(pieces, np.int64).T
            before = np.cumsum(length) - length
            new = np.r_[True, np.diff(sequence) > 0]
            offset = before - before[new][np.cumsum(new) - 1]
            tokens = np.array([len(x) // 4 for x in ids], np.int64)
            out = pa.RecordBatch.from_arrays([
                pa.concat_arrays(names).take(pa.array(doc)), pa.array(start), pa.array(length),
                pa.array([ids[d][4 * s : 4 * (s + n)] for d, s, n, _ in pieces], pa.binary()),
                pa.array(tokens[doc]), pa.array(sequence + base), pa.array(offset),
            ], schema.names)
            base += int(sequence[-1]) + 1
            held = 0
            names.clear()
            ids.clear()
            return out

        for batch in batches:
            for part in sliced(batch, text_column):
                found = encoder(tokenizer).encode([text or "" for text in part.column(text_column).to_pylist()])
                names.append(part.column(id_column))
                ids += [one + last for one in found]
                held += sum(map(len, found)) // 4 + len(found)
                if held >= GROUP_TOKENS:
                    yield flush()
        if ids:
            yield flush()

    return docs.select(id_column, text_column).mapInArrow(run, schema).withColumnRenamed("id", id_column)


def pieces_of(docs: DataFrame) -> DataFrame:
    """The documents packed for the 49k lower-case vocabulary."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences, with a checksum of each piece's ids."""
    return pieces_of(read_table(spark, folder, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
