"""Wide CSV parsing, its quarantine, per-tag files and the correlation matrices."""

from __future__ import annotations

import os

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from frames import assert_same_rows, duck_frame, spark_frame
from plantstream.operators import correlation
from plantstream.plans import observations
from plantstream.sources import csvlines

# Made-up CSV lines: sound ones in several spellings and every kind of unsound line.
LINES = [
    (1, "1,2,3"),
    (2, " 1.5 ,\t-2e1, +.5 "),
    (3, "4,5,6,,"),
    (4, "1.0E+0,2.,3\r"),
    (5, "a,b,c"),
    (6, ""),
    (7, "1,2"),
    (8, "1,2,3,4"),
    (9, "1,,3"),
    (10, "1,2,x"),
    (11, "7,8,9"),
]


def _lines(spark):
    return spark.createDataFrame([("f.csv", n, t) for n, t in LINES], "source_file string, line_no bigint, line string")


def test_sound_and_rejected_lines(spark):
    lines = _lines(spark)
    sound = {r.line_no: r.features for r in csvlines.numeric_vectors(lines, keep=("line_no",)).collect()}
    assert sound == {1: [1.0, 2.0, 3.0], 2: [1.5, -20.0, 0.5], 3: [4.0, 5.0, 6.0], 4: [1.0, 2.0, 3.0],
                     11: [7.0, 8.0, 9.0]}
    rejected = sorted(r.line_no for r in csvlines.rejected_lines(lines, keep=("line_no",)).collect())
    assert rejected == [5, 6, 7, 8, 9, 10]


def test_strict_mode_fails(spark):
    with pytest.raises((PySparkException, Py4JJavaError)):
        csvlines.numeric_vectors(_lines(spark), strict=True).collect()


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_scan_partitions_lines(spark, request, scale):
    root = request.getfixturevalue(scale)
    total = spark.read.parquet(f"{root}/observation_lines.parquet").count()
    sound = observations.numeric_csv_scan(spark, root)
    rejected = observations.rejected_csv_lines(spark, root)
    assert sound.count() + rejected.count() == total
    assert {len(r.features) for r in sound.collect()} == {24}


def _numpy_corr(x: np.ndarray):
    c = np.corrcoef(x, rowvar=False)
    const = x.min(axis=0) == x.max(axis=0)
    d = x.shape[1]
    return {(i, j): (1.0 if i == j else None if const[i] or const[j] else float(c[i, j]))
            for i in range(d) for j in range(d)}


def _check_corr(got: dict, want: dict, tol: float = 1e-8):
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g is None) == (w is None), k
        if w is not None:
            assert abs(g - w) <= tol, (k, g, w)


@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_correlation_matrix(spark, request, scale):
    root = request.getfixturevalue(scale)
    x = np.array([r.features for r in observations.numeric_csv_scan(spark, root).collect()])
    got = {(r.i, r.j): r.corr for r in observations.correlation_matrix(spark, root).collect()}
    _check_corr(got, _numpy_corr(x))


def test_correlation_job_lines(spark, sf001, scratch):
    out = os.path.join(scratch, "matrix")
    lines = {r.row_index: r.line for r in observations.correlation_job(spark, sf001, output=out).collect()}
    written = open([os.path.join(out, f) for f in os.listdir(out) if f.startswith("part-")][0]).read().splitlines()
    assert written == [lines[i] for i in sorted(lines)]
    cells = [c.split(",") for c in written]
    assert all(len(row) == len(cells) for row in cells)
    assert all(cells[i][i] == "1.0" for i in range(len(cells)))


def test_correlation_constant_and_too_few(spark):
    df = spark.createDataFrame([([1.0, 5.0, 2.0],), ([2.0, 5.0, 4.0],), ([3.0, 5.0, 6.5],)], "features array<double>")
    got = {(r.i, r.j): r.corr for r in correlation.correlation_matrix(df).collect()}
    assert got[(1, 1)] == 1.0 and got[(0, 1)] is None and got[(1, 2)] is None
    assert got[(0, 2)] == pytest.approx(np.corrcoef([1, 2, 3], [2, 4, 6.5])[0, 1], abs=1e-12)
    with pytest.raises(ValueError):
        correlation.correlation_matrix(df.limit(1))


def test_named_column_correlation(spark, sf001):
    got = {(r.col_i, r.col_j): r.corr for r in observations.named_column_correlation(spark, sf001).collect()}
    cols = observations.LINEITEM_MEASURES
    pdf = duck_frame(f"SELECT {', '.join(cols)} FROM lineitem", sf001, ("lineitem",)).dropna()
    want = _numpy_corr(pdf[list(cols)].to_numpy(dtype=float))
    _check_corr(got, {(cols[i], cols[j]): v for (i, j), v in want.items()})


def test_array_column_correlation(spark, sf001):
    got = {(r.i, r.j): r.corr for r in observations.array_column_correlation(spark, sf001).collect()}
    vecs = [r.embedding for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    x = np.array([v for v in vecs if v is not None and len(v) == 64 and not any(e is None for e in v)], dtype=float)
    _check_corr(got, _numpy_corr(x))


def test_tag_lines_and_paths(spark):
    # Made-up per-tag file lines: a header, good rows, blanks and junk.
    lines = spark.createDataFrame(
        [("TT-1", "timestamp,value"), ("TT-1", "1000,2.5"), ("TT-1", " 1001 , -3e2 "), ("TT-1", ""),
         ("TT-1", "x,1"), ("TT-1", "1000,2.5")], "tag string, line string")
    got = sorted(tuple(r) for r in csvlines.parse_tag_lines(lines).collect())
    assert got == [("TT-1", 1000, 2.5), ("TT-1", 1000, 2.5), ("TT-1", 1001, -300.0)]
    paths = spark.createDataFrame([("/data/tags/FT-1.csv",), ("/x/a.csv.bak.csv",), ("plain",)], "p string")
    tags = [r.t for r in paths.select(csvlines.tag_from_path(F.col("p")).alias("t")).collect()]
    assert tags == ["FT-1", "a.bak", "plain"]


def test_tagged_folder_scan(spark, scratch):
    folder = os.path.join(scratch, "tags")
    os.makedirs(os.path.join(folder, "sub"))
    # Made-up per-tag files, one with a glob character in its name and one in a sub-folder.
    files = {"FT-1.csv": "1000,1.5\n1001,2.5\n", "PT[2].csv": "ts,value\n5,7\n", "sub/skip.csv": "1,1\n"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w") as fh:
            fh.write(text)
    got = sorted(tuple(r) for r in csvlines.tagged_folder_scan(spark, folder).collect())
    assert got == [("FT-1", 1000, 1.5), ("FT-1", 1001, 2.5), ("PT[2]", 5, 7.0)]


def test_tag_from_path_sql(spark, sf001):
    assert_same_rows(spark_frame(observations.tag_from_path(spark, sf001)),
                     duck_frame(observations.TAG_FROM_PATH_SQL, sf001, ("tag_file_lines",)))


@pytest.mark.parametrize("scale", ["sf001", "odd"])
@pytest.mark.parametrize("name,job,sql,table", [
    ("named", observations.named_column_correlation, observations.NAMED_COLUMN_CORRELATION_SQL, "lineitem"),
    ("array", observations.array_column_correlation, observations.ARRAY_COLUMN_CORRELATION_SQL, "embeddings"),
])
def test_correlation_sql(spark, request, scale, name, job, sql, table):
    root = request.getfixturevalue(scale)
    assert_same_rows(spark_frame(job(spark, root)), duck_frame(sql, root, (table,)), rel=0.0, abs_=1e-8)


def test_correlation_of_many_columns(spark):
    # Made-up columns, more than are sent at once.
    wide = spark.range(300).select(F.transform(F.sequence(F.lit(1), F.lit(700)), lambda k: F.sin(k * F.col("id") + k)).alias("features"))
    values = np.array([row.features for row in wide.collect()])
    found = correlation.correlation_matrix(wide)
    assert found.count() == 700 * 700
    want = np.corrcoef(values, rowvar=False)
    for row in found.where("i % 97 = 3 and j % 89 = 5").collect():
        assert row.corr == pytest.approx(want[row.i, row.j], abs=1e-9)
