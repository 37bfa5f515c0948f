"""Similar texts against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from plantstream.llm import minhash


def shingles(text: str | None, size: int) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))) if words else frozenset()


def plain_groups(rows: list, size: int) -> list:
    """(id, number of shingles, smallest id reachable)."""
    sets = defaultdict(list)
    for key, text in rows:
        sets[shingles(text, size)].append(key)
    sets.pop(frozenset(), None)
    nodes, root = list(sets), {one: one for one in sets}

    def top(one):
        while root[one] is not one:
            one = root[one]
        return one

    for k, one in enumerate(nodes):
        for other in nodes[:k]:
            if 10 * min(len(one), len(other)) >= 8 * max(len(one), len(other)) and 100 * len(one & other) >= 80 * len(one | other):
                root[top(one)] = top(other)
    lowest = defaultdict(list)
    for one in nodes:
        lowest[top(one)] += sets[one]
    return sorted((key, len(found), min(lowest[top(found)]) if found else key)
                  for key, text in rows for found in [shingles(text, size)])


def test_given_documents(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = [tuple(row) for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
        got = minhash.similar_documents(spark, folder).collect()
        assert sorted(tuple(row)[:3] for row in got) == plain_groups(rows, 4)
        assert all(row.kept == (row.doc_id == row.component_id) for row in got)


def test_copies_of_one_original(spark):
    """Made-up copies that are linked through their original only, two chains, short and odd texts, extra columns."""
    chance = random.Random(4)
    original = [f"w{k}" for k in range(150)]
    rows = [(77, " ".join(original))]
    for key in range(100, 160):
        copy = list(original)
        for place in chance.sample(range(150), 3):
            copy[place] = f"x{key}-{place}"
        rows.append((key, " ".join(copy)))
    chain = [f"c{k}" for k in range(200)]
    rows += [(300 - step, " ".join(chain[8 * step : 100 + 8 * step])) for step in range(12)]
    # Two originals with copies of their own, linked by one copy that lies between them.
    rows += [(400 + k, " ".join(f"d{place}" for place in range(first, first + 100) if place % 23 != k))
             for k, first in enumerate([0] * 9 + [20] * 8 + [10])]
    rows += [(1, None), (2, ""), (3, " \n"), (4, "one Two"), (5, "ONE two"), (6, "one two three"), (4, "one Two"), (7, "a b c d e"), (8, "a b c d e a b c d e")]
    df = spark.createDataFrame([(*row, 1, b"x") for row in rows], "doc_id long, text string, n_shingles int, node binary")
    got = sorted(map(tuple, minhash.similar_texts(df, shingle_words=3).collect()))
    assert got == plain_groups(rows, 3)
    assert minhash.similar_texts(df.limit(0)).collect() == []


def test_full_sets_only_of_likely_partners(spark, monkeypatch):
    """Texts that share bands by chance, with two fifths of their shingles in common, are told apart by estimates."""
    asked, build = [], minhash._full_sets
    monkeypatch.setattr(minhash, "_full_sets", lambda docs, nodes, *rest: asked.append(nodes.count()) or build(docs, nodes, *rest))
    passage = " ".join(f"p{k}" for k in range(400))
    rows = [(key, passage + "".join(f" w{key}-{k}" for k in range(300))) for key in range(30)]
    rows += [(30, rows[0][1] + " more")]
    got = minhash.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(row.component_id for row in got) == [0, *range(30)]
    assert 2 <= max(asked) < 10


@pytest.mark.parametrize("share", [0.5, 0.8, 0.95])
def test_estimates(spark, share):
    """Agreeing bits, less those that agree by chance, tell how far two sets overlap."""
    chance = np.random.default_rng(3)
    sets = []
    for _ in range(100):
        pool = chance.integers(0, 1 << 63, 2000).astype(np.uint64)
        apart = int(1000 * (1 - share) / (1 + share))
        sets += [pool[:1000], pool[apart : 1000 + apart]]
    least = minhash.minima(np.concatenate(sets), np.arange(0, 200_000, 1000))
    bits = minhash.packed_bits(least).view(np.int64).tolist()
    df = spark.createDataFrame(list(zip(bits[::2], bits[1::2])), "a array<long>, b array<long>")
    agree = np.array([row[0] for row in df.select(minhash.agreeing(df.a, df.b)).collect()])
    assert abs((agree.mean() / minhash.MINIMA - 0.25) / 0.75 - share) < 0.02
    assert share != 0.8 or agree.min() >= minhash.least_agreeing(80)
