"""Headerless numeric CSV and per-tag ``timestamp,value`` files, parsed with Spark built-ins.

The wide CSV holds one observation per line, columns known by position only.
A line is sound when, after dropping trailing commas and trimming every cell
of characters up to U+0020, each cell is a decimal number and the
line has the common width ``d`` (the most frequent cell count among lines
whose cells all parse). Unsound lines go to a quarantine; in strict mode
the first one stops the job.

Lines are normalised with one regular expression pass each and checked with
one anchored pattern, so the parse stays inside generated code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantstream.sources.listed import hidden, listed_lines

# A decimal number: optional sign, digits with an optional point and fraction (or a point and
# fraction), optional exponent.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_NUMERIC_LINE = rf"^{NUMBER}(?:,{NUMBER})*$"
_BLANKS = r"[\x00-\x20]"


def normalized_line(line: Column) -> Column:
    """The line without its trailing commas, and without blanks around every other comma and at both ends.

    A carriage return is part of the line's end; a last cell of blanks is a cell.
    """
    whole = F.regexp_replace(line, r",*\r?$", "")
    squeezed = F.regexp_replace(whole, rf"{_BLANKS}*,{_BLANKS}*", ",")
    return F.regexp_replace(squeezed, rf"^{_BLANKS}+|{_BLANKS}+$", "")


def with_cells(lines: DataFrame, *, line_col: str = "line") -> DataFrame:
    """Add ``_norm`` (normalised text), ``_numeric`` (every cell a number) and ``_width`` (cell count)."""
    norm = normalized_line(F.col(line_col))
    return (
        lines.withColumn("_norm", norm)
        .withColumn("_numeric", F.coalesce(F.col("_norm").rlike(_NUMERIC_LINE), F.lit(False)))
        .withColumn("_width", F.size(F.split(F.col("_norm"), ",", -1)))
    )


def common_width(cells: DataFrame) -> int:
    """Most frequent cell count among all-numeric lines (ties go to the wider count).

    Only one row per distinct width reaches the driver.
    """
    rows = cells.where("_numeric").groupBy("_width").count().collect()
    if not rows:
        raise ValueError("no line of the CSV is numeric")
    return max(rows, key=lambda r: (r["count"], r["_width"]))["_width"]


def _sound(width: int) -> Column:
    return F.col("_numeric") & (F.col("_width") == F.lit(width))


def numeric_vectors(lines: DataFrame, *, line_col: str = "line", keep: tuple[str, ...] = (),
                    width: int | None = None, strict: bool = False) -> DataFrame:
    """``(*keep, features array<double>)`` for every sound line, in the order of its cells.

    ``width`` fixes ``d``; by default it is inferred from the lines. With
    ``strict`` any unsound line raises an error instead of being left out.
    """
    cells = with_cells(lines, line_col=line_col)
    d = width if width is not None else common_width(cells)
    ok = _sound(d)
    if strict:
        ok = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("unsound CSV line: "), F.substring(F.col(line_col), 1, 200)))
        )
    features = F.transform(F.split(F.col("_norm"), ",", -1), lambda c: c.try_cast("double"))
    return cells.where(ok).select(*keep, features.alias("features"))


def rejected_lines(lines: DataFrame, *, line_col: str = "line", keep: tuple[str, ...] = (),
                   width: int | None = None) -> DataFrame:
    """``(*keep, line)`` for every line that is not sound: headers, blanks, bad cells, ragged rows."""
    cells = with_cells(lines, line_col=line_col)
    d = width if width is not None else common_width(cells)
    return cells.where(~_sound(d)).select(*keep, line_col)


def read_numeric_csv(spark, path: str, **kwargs) -> DataFrame:
    """Scan headerless numeric CSV files as text and parse each line into ``features``.

    ``path`` may be a file, a folder or a glob; the source file and line text
    are kept as ``source_file`` and ``line``.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("source_file"),
                                         F.col("value").alias("line"))
    return numeric_vectors(lines, keep=("source_file",), **kwargs)


# ---------------------------------------------------------------------------------------------
# Per-tag files: one ``timestamp,value`` CSV per sensor tag, the tag named by the file.

_TAG_LINE = rf"^{_BLANKS}*([+-]?[0-9]+){_BLANKS}*,{_BLANKS}*({NUMBER}){_BLANKS}*$"


def file_name(path: Column) -> Column:
    """Everything after the last ``/``."""
    return F.regexp_replace(path, r"^.*/", "")


def tag_from_path(path: Column) -> Column:
    """The file name without its folders, with every lower-case ``.csv`` removed anywhere in it."""
    return F.regexp_replace(file_name(path), r"\.csv", "")


def decoded_file_name(uri_path: Column) -> Column:
    """A file's real name from Spark's percent-encoded path; a ``+`` stays a plus sign."""
    return F.url_decode(F.regexp_replace(file_name(uri_path), r"\+", "%2B"))


def parse_tag_lines(lines: DataFrame, *, line_col: str = "line", tag_col: str = "tag") -> DataFrame:
    """``(tag, timestamp, value)`` for each line that is an integer, a comma and a number.

    Headers, empty lines and any other line give no row; repeated lines each give a row.
    """
    line = F.col(line_col)
    ts = F.regexp_extract(line, _TAG_LINE, 1).try_cast("bigint")
    value = F.regexp_extract(line, _TAG_LINE, 2).try_cast("double")
    return (
        lines.where(line.rlike(_TAG_LINE))
        .select(F.col(tag_col).alias("tag"), ts.alias("timestamp"), value.alias("value"))
        .where(F.col("timestamp").isNotNull())
    )


def list_regular_files(spark, folder: str) -> list[tuple[str, int]]:
    """Path and size of each regular file directly in ``folder`` (no sub-folders), from one listing."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted((s.getPath().toString(), s.getLen()) for s in fs.listStatus(path) if s.isFile())


def escape_glob(path: str) -> str:
    """A path with Hadoop's glob characters escaped, so a file name is read literally."""
    return "".join("\\" + ch if ch in "*?[]{}\\" else ch for ch in path)


def tagged_folder_scan(spark, folder: str) -> DataFrame:
    """Read every regular file directly in ``folder`` as ``timestamp,value`` lines, tagged by file name.

    Only the folder itself is listed; its sub-folders are not read. Every file
    is read whatever its name, and the tag follows the file's real name.
    """
    files = list_regular_files(spark, folder)
    unseen = [(path, size) for path, size in files if hidden(path.rsplit("/", 1)[-1])]
    seen = [escape_glob(path) for path, size in files if (path, size) not in set(unseen)]
    parts = []
    if seen:
        parts.append(spark.read.text(seen).select(
            tag_from_path(decoded_file_name(F.col("_metadata.file_path"))).alias("tag"), F.col("value").alias("line")))
    if unseen or not seen:
        parts.append(listed_lines(spark, unseen).select(tag_from_path(F.col("path")).alias("tag"), "line"))
    return parse_tag_lines(reduce(DataFrame.unionAll, parts))
