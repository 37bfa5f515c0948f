"""Lines of listed files of any name, read by tasks through the file system's own interface.

Spark's readers pass over files whose names begin with ``_`` or ``.``. Here every path that is given is
read. A large file is cut into blocks for several tasks; a line belongs to the block that it begins in.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20
_RUN_ON = 1 << 16


def hidden(name: str) -> bool:
    """Whether Spark's readers pass over a file of this name."""
    return name[:1] in ("_", ".") or name.endswith("._COPYING_")


def _opened(path: str):
    from pyarrow import fs

    scheme, _, rest = path.partition(":")
    if scheme == "file" or not rest.startswith("//"):
        return fs.LocalFileSystem().open_input_file("/" + path.removeprefix("file:").lstrip("/"))
    place, _, key = rest[2:].partition("/")
    files, root = fs.FileSystem.from_uri(f"{scheme.replace('s3a', 's3')}://{place}/")
    return files.open_input_file(f"{root.rstrip('/')}/{key}")


def block_lines(file, start: int, stop: int) -> list[str]:
    """The lines that begin at a byte from ``start`` on and before ``stop``."""
    before = max(start - 1, 0)
    file.seek(before)
    data = file.read(stop - before).replace(b"\r", b"\n")
    if start:
        _, end, data = data.partition(b"\n")
    if not data:
        return []
    while not data.endswith(b"\n") and (more := file.read(_RUN_ON).replace(b"\r", b"\n")):
        line, end, _ = more.partition(b"\n")
        data += line + end
    return data.removesuffix(b"\n").decode("utf-8", "replace").split("\n")


def listed_lines(spark: SparkSession, files: Sequence[tuple[str, int]], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``(path, line)`` for each line of the files, given as path and size. Line ends may be of any kind.

    A carriage return before a line feed gives an empty line more.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"]):
                with _opened(path) as file:
                    lines = block_lines(file, start, start + block_bytes)
                yield pd.DataFrame({"path": path, "line": lines}, dtype=object)

    blocks = spark.createDataFrame([(path, size) for path, size in files if size], "path string, size long").select(
        "path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(block_bytes).cast("long"))).alias("start"))
    return blocks.repartition("path", "start").mapInPandas(run, "path string, line string")
