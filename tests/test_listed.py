"""Files of any name are read whole, however they are cut into blocks."""

from __future__ import annotations

import os

import pytest

from plantstream.sources import csvlines, listed


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_every_line_once(spark, scratch, block):
    texts = {"_a b%20.csv": "1,2\n\nlonger line\r\nΔé\rlast", ".b": "\n\nx\n", "_empty": "", "c": "one"}
    for name, text in texts.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as file:
            file.write(text)
    found = listed.listed_lines(spark, csvlines.list_regular_files(spark, scratch), block)
    lines = sorted((os.path.basename(row.path), row.line) for row in found.collect() if row.line)
    assert lines == sorted((name, line) for name, text in texts.items() for line in text.splitlines() if line)


def test_folder_scan_reads_hidden_names(spark, scratch):
    os.makedirs(f"{scratch}/_folder")
    for name in ("a.csv", "_b.csv", ".c Δ.csv", "_d=1.csv"):
        with open(f"{scratch}/{name}", "w") as file:
            file.write("time,value\n1,2.5\n2,3\n")
    # Local file systems keep checksums in hidden files; these hold no readings.
    found = csvlines.tagged_folder_scan(spark, scratch).groupBy("tag").count().collect()
    assert {tuple(row) for row in found} == {("a", 2), ("_b", 2), (".c Δ", 2), ("_d=1", 2)}
