"""Deriving columns from texts in Arrow batches, and cutting lineage in the shared folder."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Bytes of text handled at once; the work arrays take some dozen times as much.
SLICE_BYTES = 1 << 20


def shared_folder(spark: SparkSession) -> str:
    """The folder that spark.checkpoint.dir names; where it is unset, a new one if all tasks run on this machine."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if not shared and context.master.split("[")[0] != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows of df, written to the folder that all executors share."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def sampled(rows: DataFrame, id_column: str, most: int) -> DataFrame:
    """Up to so many rows, those whose ids have the least hashes.

    In a larger table, tasks first drop all rows above a threshold that leaves about twice as many in total,
    so what they send to be sorted doesn't grow with their number.
    """
    order, count = F.xxhash64(id_column), rows.count()
    if count > 2 * most:
        rows = rows.where(order <= F.lit((2 * most << 64) // count - (1 << 63)))
    return rows.orderBy(order, id_column).limit(most)


def held_out(doc_id: str) -> F.Column:
    """True for the third of all documents that models are never fitted on."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a string array, null as empty, and where each text begins and ends."""
    column = column.cast(pa.string()).fill_null("")
    _, offsets, data = column.buffers()
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    cuts = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    everything = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return everything[cuts[0] : cuts[-1]], cuts - cuts[0]


def sliced(batch: pa.RecordBatch, text: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with at most so many bytes of text; a longer text comes alone."""
    _, cuts = utf8(batch.column(text))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(cuts, cuts[first] + most, side="right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def with_text_columns(
    df: DataFrame,
    text: str,
    added: str,
    compute: Callable[[pa.RecordBatch], Mapping[str, pa.Array]],
    keep: list[str] | None = None,
) -> DataFrame:
    """df with the columns that compute derives from slices of its rows.

    added is their schema as DDL. Input columns of the same names are replaced. keep names the
    input columns to return, all by default.
    """
    new = StructType.fromDDL(added)
    names = {name.lower() for name in new.names}
    kept = [name for name in (df.columns if keep is None else keep) if name.lower() not in names]
    schema = StructType([df.schema[name] for name in kept] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in sliced(batch, text):
                columns = compute(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column(name) for name in kept] + [columns[name] for name in new.names],
                    names=schema.names,
                )

    return df.mapInArrow(run, schema)
