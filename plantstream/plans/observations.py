"""Batch correlation jobs: the wide observation CSV, named table columns and array columns.

``observation_lines`` holds the CSV as landed lines ``(source_file, line_no,
line)``; ``read_numeric_csv`` reads the same from CSV files directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantstream.operators import correlation, monitor
from plantstream.sources import csvlines
from plantstream.sources.tables import read_table
from plantstream.streaming.jobs import job_folder

LINES_TABLE = "observation_lines"
TAG_LINES_TABLE = "tag_file_lines"
LINEITEM_MEASURES = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LINES_TABLE).select("source_file", "line_no", "line")


def numeric_csv_scan(spark: SparkSession, root: str, *, strict: bool = False) -> DataFrame:
    """``(source_file, line_no, features)`` for every sound line of the wide CSV."""
    return csvlines.numeric_vectors(_lines(spark, root), keep=("source_file", "line_no"), strict=strict)


def rejected_csv_lines(spark: SparkSession, root: str) -> DataFrame:
    """``(source_file, line_no, line)`` for every line that cannot be read as an observation."""
    return csvlines.rejected_lines(_lines(spark, root), keep=("source_file", "line_no"))


def correlation_matrix(spark: SparkSession, root: str, *, strict: bool = False) -> DataFrame:
    """``(i, j, corr)``: Pearson correlation of every pair of CSV positions over all sound lines."""
    return correlation.correlation_matrix(numeric_csv_scan(spark, root, strict=strict))


def correlation_job(spark: SparkSession, root: str, *, strict: bool = False,
                    output: str | None = None) -> DataFrame:
    """The correlator: ``(row_index, line)``, one comma-separated text line per matrix row.

    The lines are written to ``output``, or to a new job folder, as text in row order
    (the matrix is d lines, so one file is written).
    """
    output = output or job_folder(spark, "correlation")
    lines = correlation.matrix_lines(correlation_matrix(spark, root, strict=strict))
    lines.orderBy("row_index").select("line").coalesce(1).write.mode("overwrite").text(output)
    written = spark.read.text(output, wholetext=True)
    return written.select(F.posexplode(F.split(F.rtrim(F.col("value"), F.lit("\n")), "\n")).alias("row_index", "line"))


def process_monitor_job(spark: SparkSession, root: str, *, share: float = monitor.SHARE, output: str | None = None) -> DataFrame:
    """``(source_file, line_no, t2, spe)``: how far each observation departs from the way the sensors usually move together.

    The scores are written to ``output``, or to a new job folder, so that looking at them doesn't repeat the work.
    """
    output = output or job_folder(spark, "process-monitor")
    observations = numeric_csv_scan(spark, root)
    monitor.pattern_scores(observations, keep=("source_file", "line_no"), share=share).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def named_column_correlation(spark: SparkSession, root: str) -> DataFrame:
    """``(col_i, col_j, corr)`` over the four line-item measures."""
    return correlation.named_correlation(read_table(spark, root, "lineitem"), LINEITEM_MEASURES)


def array_column_correlation(spark: SparkSession, root: str) -> DataFrame:
    """``(i, j, corr)`` over the positions of the embedding vectors."""
    vectors = correlation.array_vectors(read_table(spark, root, "embeddings"), "embedding")
    return correlation.correlation_matrix(vectors)


def tag_from_path(spark: SparkSession, root: str) -> DataFrame:
    """``(file_path, tag)`` for every distinct per-tag file path."""
    paths = read_table(spark, root, TAG_LINES_TABLE).select("file_path").distinct()
    return paths.select("file_path", csvlines.tag_from_path(F.col("file_path")).alias("tag"))


# DuckDB statement of the tag of every per-tag file path, over the tables registered as views.
TAG_FROM_PATH_SQL = """
SELECT file_path, replace(regexp_replace(file_path, '^.*/', ''), '.csv', '') AS tag
FROM (SELECT DISTINCT file_path FROM tag_file_lines)"""


def _pair_corr_sql(x: str, y: str, same: bool) -> str:
    if same:
        return "any_value(1.0)"
    return (f"CASE WHEN min({x}) = max({x}) OR min({y}) = max({y}) THEN NULL "
            f"ELSE greatest(-1.0, least(1.0, corr({x}, {y}))) END")


def _named_correlation_sql(columns: tuple[str, ...]) -> str:
    """One SELECT per ordered pair of ``columns`` over the rows with no null or NaN in any of them."""
    kept = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c}::DOUBLE)" for c in columns)
    pairs = [
        f"SELECT '{a}' AS col_i, '{b}' AS col_j, {_pair_corr_sql(f'{a}::DOUBLE', f'{b}::DOUBLE', a == b)} AS corr "
        f"FROM lineitem WHERE {kept}"
        for a in columns for b in columns
    ]
    return "\nUNION ALL\n".join(pairs)


# DuckDB statement of the correlation of the four line-item measures, one row per ordered pair.
NAMED_COLUMN_CORRELATION_SQL = _named_correlation_sql(LINEITEM_MEASURES)

# DuckDB statement of the correlation of every pair of embedding positions, over the rows whose
# embedding has the most common length and no null or NaN element.
ARRAY_COLUMN_CORRELATION_SQL = f"""
WITH good AS (
    SELECT embedding FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR isnan(x::DOUBLE))) = 0
),
d AS (SELECT len(embedding) AS n FROM good GROUP BY 1 ORDER BY count(*) DESC, n DESC LIMIT 1),
obs AS (SELECT embedding FROM good WHERE len(embedding) = (SELECT n FROM d)),
cells AS (
    SELECT i::INT AS i, j::INT AS j, embedding[i + 1]::DOUBLE AS x, embedding[j + 1]::DOUBLE AS y
    FROM obs, range((SELECT n FROM d)) a(i), range((SELECT n FROM d)) b(j)
)
SELECT i, j, CASE WHEN i = j THEN 1.0 ELSE {_pair_corr_sql("x", "y", False)} END AS corr
FROM cells GROUP BY i, j"""
