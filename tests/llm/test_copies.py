"""Exact and near copies and repeated passages against brute force, on small made-up texts."""

from __future__ import annotations

import hashlib
import re
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pytest
import xxhash

from plantstream.llm import exact_dedup, repeated_phrases, simhash

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = str.maketrans(LETTERS, LETTERS.lower())
WORD = re.compile("[^\x20\x09-\x0D]+")
LINE = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen"
LONG = " ".join(f"word{k}" for k in range(9000))
#: Stands for a null id, which comes after all others.
NO_ID = float("inf")

#: Made up: nulls, empty and long texts, cases, repeated rows, and passages that documents share.
ROWS = [
    (1, None), (2, ""), (3, "Same text"), (4, "same TEXT"), (4, "same TEXT"), (5, "same text "), (6, "É"), (7, "é"),
    (8, LINE), (9, f"before {LINE}\n{LINE} after"), (10, LINE.replace("seven", "7")), (11, LONG), (12, LONG + " end"),
    (13, LONG), (14, f"x {LINE} {LONG}"), (15, " \t\n "), (None, LINE), (16, "a b " * 30), (17, "a b " * 31),
]


@pytest.fixture(scope="module")
def docs(spark):
    # The last columns have names that the operators give to their results.
    rows = [(*row, "given", 5) for row in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, fingerprint int").repartition(3)


@pytest.mark.parametrize("part_rows", [1, exact_dedup.PART_ROWS])
def test_exact_copies(docs, monkeypatch, part_rows):
    # With parts of one document, every group is dealt to several tasks.
    monkeypatch.setattr(exact_dedup, "PART_ROWS", part_rows)
    found = exact_dedup.mark_copies(docs).collect()
    assert len(found) == len(ROWS) and {row.doc.kept for row in found} == {"given"}
    groups: dict[str, list] = {}
    for doc_id, text in ROWS:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    for row in found:
        same = groups[(row.doc.text or "").translate(LOWER)]
        assert (row.keep_id, row.group_size) == (max(same, key=lambda x: -1 if x is None else x), len(same))
    stay = [row.keep_id for row in found if row.kept]
    assert len(stay) == len(groups) == len(set(stay))


def test_exact_copies_equal_sql(spark, odd):
    columns = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    found = {tuple(row) for row in exact_dedup.exact_copies(spark, odd).select(columns).collect()}
    with duckdb.connect() as db:
        db.execute(f"CREATE VIEW documents AS SELECT * FROM '{odd}/documents.parquet'")
        assert found == set(db.execute(exact_dedup.EXACT_COPIES_SQL).fetchall())


def _fingerprint(text: str | None) -> int:
    words = WORD.findall((text or "").translate(LOWER))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


def test_near_duplicates(docs):
    ids = {NO_ID if doc_id is None else doc_id: _fingerprint(text) for doc_id, text in ROWS}
    root = {doc_id: doc_id for doc_id in ids}
    for _ in ids:
        for a, b in combinations(ids, 2):
            if (ids[a] ^ ids[b]).bit_count() <= 2:
                root[a] = root[b] = min(root[a], root[b])
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(ROWS)
    assert {(NO_ID if row.doc_id is None else row.doc_id, row.fingerprint % (1 << 64), row.component_id) for row in found} == {(k, ids[k], root[k]) for k in ids}


def test_links_between_fingerprints(spark):
    """A chain of near fingerprints is one component, however long."""
    base = 0x0123456789ABCDEF
    chain = [base]
    for k in range(60):
        chain.append(chain[-1] ^ (1 << k))
    values = [(x - (1 << 64) if x >> 63 else x,) for x in [*chain, ~base & ((1 << 64) - 1)]]
    links = simhash.near_prints(spark.createDataFrame(values, "fingerprint long"))
    from plantstream.llm.components import components

    found = components(links).collect()
    assert len(found) == len(chain) and len({row.root for row in found}) == 1


@pytest.mark.parametrize("shard_bytes", [1 << 21, 200])
def test_repeated_passages(docs, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeated_phrases, "SHARD_BYTES", shard_bytes)
    rows = [(NO_ID if doc_id is None else doc_id, text) for doc_id, text in ROWS]
    first: dict[tuple, int] = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words = WORD.findall(text or "")
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), doc_id)
    want = set()
    for doc_id, text in rows:
        words, gone = WORD.findall(text or ""), set()
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < doc_id:
                gone.update(range(k, k + 13))
        want.add((doc_id, len(words), len(gone), " ".join(word for k, word in enumerate(words) if k not in gone)))
    found = repeated_phrases.remove_repeats(docs).collect()
    assert len(found) == len(rows) and {(NO_ID if row[0] is None else row[0], *row[1:]) for row in found} == want


def test_windows_with_one_hash_are_told_apart():
    # Made-up windows of three shards: all have the same first hash, but only two the same second one.
    def row(shard, doc, check):
        values = (repeated_phrases._small(np.array([x], np.uint64)) for x in (7, doc))
        return dict(zip(("windows", "first"), values), shard=shard, part=0, checks=np.array([check], np.uint16).tobytes())

    found = repeated_phrases.later_windows(pa.Table.from_pylist([row(0, 3, 1), row(1, 1, 2), row(2, 5, 1)]))
    assert [bool(one[0]) for one in found.column("later").to_pylist()] == [False, False, True]


def test_empty_tables(docs):
    none = docs.where("false")
    assert exact_dedup.mark_copies(none).isEmpty()
    assert simhash.near_duplicates(none).isEmpty()
    assert repeated_phrases.remove_repeats(none).isEmpty()


def test_digests(spark, sf001):
    row = repeated_phrases.documents_without_repeats(spark, sf001).orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").first().text
    assert row.n_removed == 0 and row.kept_sha256 == hashlib.sha256(" ".join(WORD.findall(text)).encode()).hexdigest()
