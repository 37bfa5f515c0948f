"""Token ids in compressed files that give back any document alone.

Short documents compress badly by themselves, so all share a zstandard dictionary trained on a sample
of them. Each document is a frame of its own. A file row holds the frames of consecutive documents
with the place of each, and the hash of the dictionary that they need.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from plantstream.llm.batches import sampled, shared_folder, sliced
from plantstream.llm.encoding import encoder, tokenizer_file
from plantstream.sources.tables import read_table

#: Documents and tokens of each that the dictionary is trained on, and its size.
SAMPLE_DOCS, SAMPLE_TOKENS, DICTIONARY_BYTES = 1000, 4096, 64 << 10


def _stored(ids: bytes) -> bytes:
    """32-bit ids as they are compressed: low halves, then high halves, which are mostly zero."""
    return np.frombuffer(ids, "<u2").reshape(-1, 2).T.tobytes()


def _restored(data: bytes) -> bytes:
    return np.frombuffer(data, "<u2").reshape(2, -1).T.tobytes()


def train_dictionary(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text") -> bytes:
    """A dictionary for the ids of up to SAMPLE_DOCS documents, chosen by the hash of their id.

    Empty if the sample is too small to train on; documents are then compressed without one.
    """
    chosen = [row[0] for row in sampled(docs.select(id_column), id_column, SAMPLE_DOCS).collect()]
    rows = docs.where(F.col(id_column).isin(chosen)).select(F.substring(text_column, 1, 4 * SAMPLE_TOKENS)).collect()
    samples = [_stored(ids[: 4 * SAMPLE_TOKENS]) for ids in encoder(tokenizer).encode(sorted(row[0] or "" for row in rows))]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [sample for sample in samples if sample]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


@lru_cache(maxsize=2)
def _codec(dictionary: bytes) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=1, dict_data=shared), zstandard.ZstdDecompressor(dict_data=shared)


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> None:
    """Write each document's ids, without special tokens, and end_id, in ascending order of id.

    path is a new folder on a file system that Spark writes to: "frames" has the documents and
    "dictionary" what they were compressed with. Null counts as empty, rows that repeat an id are
    kept, and an empty table gives empty files.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer, id_column, text_column)
    digest = zlib.crc32(dictionary)
    spark.createDataFrame([(digest, bytearray(dictionary))], "dictionary_hash long, dictionary binary").coalesce(
        1).write.parquet(f"{path}/dictionary")
    last = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[id_column].dataType
    schema = StructType([
        StructField("first_id", kind), StructField("last_id", kind),
        *StructType.fromDDL("part int, row int, tokens long, dictionary_hash long, n_tokens array<long>, "
                            "ends array<long>, frames binary"),
        StructField("ids", ArrayType(kind)),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress, row = _codec(dictionary)[0].compress, 0
        for batch in batches:
            for part in sliced(batch, text_column):
                ids = [one + last for one in encoder(tokenizer).encode([x or "" for x in part.column(text_column).to_pylist()])]
                frames = [compress(_stored(one)) for one in ids]
                names, counts = part.column(id_column), [len(one) // 4 for one in ids]
                whole = pa.array([0, len(names)], pa.int32())
                yield pa.RecordBatch.from_arrays([
                    names[:1], names[-1:], pa.array([TaskContext.get().partitionId()], pa.int32()),
                    pa.array([row], pa.int32()), pa.array([sum(counts)]), pa.array([digest]),
                    pa.ListArray.from_arrays(whole, pa.array(counts)),
                    pa.ListArray.from_arrays(whole, pa.array(np.cumsum([len(frame) for frame in frames]))),
                    pa.array([b"".join(frames)], pa.binary()), pa.ListArray.from_arrays(whole, names),
                ], schema.names)
                row += 1

    ordered = docs.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)
    ordered.mapInArrow(run, schema).write.option("compression", "uncompressed").parquet(f"{path}/frames")


def read_tokens(spark: SparkSession, path: str, wanted: list | None = None) -> DataFrame:
    """(id, start, ids) of every document written to path, or of the wanted ids alone.

    start counts the ids of all documents before it; ids are little-endian unsigned 32-bit integers.
    Only the frames of wanted documents are decompressed.
    """
    rows = spark.read.parquet(f"{path}/frames")
    # First over the parts, then within each, so no task sees more than a part's rows.
    parts = rows.groupBy("part").agg(F.sum("tokens").alias("all")).withColumn(
        "before", F.sum("all").over(Window.orderBy("part")) - F.col("all")).select("part", "before")
    within = Window.partitionBy("part").orderBy("row")
    starts = rows.select("part", "row", "tokens").join(parts, "part").select(
        "part", "row", (F.col("before") + F.sum("tokens").over(within) - F.col("tokens")).alias("start"))
    if wanted is not None:
        held = [(F.col("first_id") <= one) & (F.col("last_id") >= one) for one in wanted]
        rows = rows.where(F.exists(F.array(*held), lambda x: x) if held else F.lit(False))
    dictionaries = {row[0]: bytes(row[1]) for row in spark.read.parquet(f"{path}/dictionary").collect()}
    chosen = None if wanted is None else set(wanted)
    schema = StructType([StructField("id", rows.schema["first_id"].dataType)] + StructType.fromDDL("start long, ids binary").fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                start, digest, counts, ends, frames, names = (batch.column(name)[at] for name in (
                    "start", "dictionary_hash", "n_tokens", "ends", "frames", "ids"))
                decompress = _codec(dictionaries[digest.as_py()])[1].decompress
                ends, frames, names = np.append(0, ends.values.to_numpy()), memoryview(frames.as_buffer()), names.values
                before = start.as_py() + np.cumsum(np.append(0, counts.values.to_numpy()))
                take = [k for k in range(len(names)) if chosen is None or names[k].as_py() in chosen]
                yield pa.RecordBatch.from_arrays([
                    names.take(pa.array(take, pa.int64())), pa.array(before[take], pa.int64()),
                    pa.array([_restored(decompress(frames[ends[k] : ends[k + 1]])) for k in take], pa.binary()),
                ], schema.names)

    needed = ["start", "dictionary_hash", "n_tokens", "ends", "frames", "ids"]
    # A row holds many documents, so the places of all rows are small; the frames stay where they are read.
    return rows.join(F.broadcast(starts), ["part", "row"]).select(*needed).mapInArrow(run, schema)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token ids to a new shared folder, and a checksum of what is read back."""
    path = f"{shared_folder(spark)}/token-ids-{uuid.uuid4().hex}"
    write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
