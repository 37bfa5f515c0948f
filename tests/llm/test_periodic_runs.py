"""Periodic runs against a search that tries every period, on made-up texts of few different words."""

from __future__ import annotations

import random

import numpy as np
import pytest

from plantstream.llm import periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing each word with the one a period before."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_rest(words: list, runs: list) -> list:
    gone = {k for start, length, period in runs for k in range(start + period, start + length)}
    return [word for k, word in enumerate(words) if k not in gone]


@pytest.mark.parametrize("seed", range(40))
def test_runs_of_symbols(seed):
    chance = random.Random(seed)
    texts = []
    for _ in range(chance.randint(1, 12)):
        text = [chance.randrange(chance.choice([1, 2, 3, 50])) for _ in range(chance.randint(0, 40))]
        for _ in range(chance.randint(0, 4)):
            text += chance.choice([text[-chance.randint(1, 9) :], text[:5], [1, 2, 1, 1]]) * chance.randint(1, 9)
        texts.append(text[:600])
    first = np.cumsum([0, *map(len, texts)])
    symbols = np.array([symbol for text in texts for symbol in text], np.uint64)
    want = [(k, *run) for k, text in enumerate(texts) for run in plain_runs(text)]
    assert list(map(tuple, periodic_runs.find_runs(symbols, first).tolist())) == want


def test_texts(spark):
    """Odd texts, a repeated row, and columns that share the names of the results."""
    made_up = [None, "", " \n", "one", "a " * 5, "a " * 6, "b\ta\n" * 900, "x " + "a b c " * 4 + "a y", "Ab ab " * 3 + "é é " * 7,
               "up " * 4000 + "down " * 4000, "a b " * 9 + "a " * 9 + "a b " * 9, "one"]
    docs = spark.createDataFrame([(k, text, "old", 1) for k, text in enumerate(made_up)], "id long, text string, Runs string, start int")
    rows = periodic_runs.mark_runs(docs).collect()
    assert len(rows) == len(made_up)
    for row in rows:
        words = [word.decode() for word in (row.text or "").encode().split()]
        runs = plain_runs(words)
        assert [tuple(run) for run in row.runs] == runs
        assert row.collapsed == " ".join(plain_rest(words, runs))
    assert periodic_runs.mark_runs(docs.limit(0)).collect() == []


def test_longest_run(spark):
    """The longest run is named; of equally long ones, the first."""
    docs = spark.createDataFrame([("a a a a a a x b b b b b b y c c c c c",), (None,)], "text string")
    first, none = periodic_runs.mark_runs(docs).orderBy("text", ascending=False).select(*periodic_runs.run_digests()).collect()
    assert tuple(first)[:5] == (2, 0, 6, 1, 6000) and tuple(none)[:5] == (0, None, None, None, None)
    assert none.runs_sha256 == none.collapsed_sha256 and len(none.runs_sha256) == 64
