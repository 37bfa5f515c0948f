"""The corpus pipeline on the odd tables: what each stage keeps."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from plantstream.llm.batches import sampled
from plantstream.llm.encoding import encoder, tokenizer_file


def test_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, odd)
        assert kept.columns == docs.columns
        docs = spark.createDataFrame(kept.collect(), kept.schema)
        counts.append(docs.count())
    assert counts[1] == counts[0] - 16 and counts == sorted(counts, reverse=True) and counts[-1] > 0.85 * counts[0]
    pieces = corpus_pipeline.packed(spark, docs, odd)
    assert pieces.select("doc_id").distinct().count() == counts[-1]


def test_documents_stay_without_labels(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    want = Counter(row.doc_id for row in docs.collect() if any(map(str.isalpha, row.text or "")))
    assert want and Counter(row.doc_id for row in corpus_pipeline.known_language(spark, docs, odd).collect()) == want


def test_near_copies_without_id_stay(spark, odd):
    docs = spark.createDataFrame([(1, "one text"), (2, "one text"), (None, "one text"), (None, "other")], "doc_id long, text string")
    kept = corpus_pipeline.without_near_copies(spark, docs, odd).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, "one text"), (None, "one text"), (None, "other")])


def test_run_returns_the_tokens_of_each_kept_text(spark, odd):
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    pieces = sorted(corpus_pipeline.run(spark, odd).collect(), key=lambda piece: (piece.doc_id, piece.start))
    found = {}
    for piece in pieces:
        assert piece.start * 4 == len(found.get(piece.doc_id, b"")) and piece.length * 4 == len(piece.ids)
        found[piece.doc_id] = found.get(piece.doc_id, b"") + piece.ids
    want = encoder(tokenizer_file("word_bpe_49k.json")).encode([texts[doc_id] for doc_id in found])
    assert found and list(found.values()) == [ids + b"\1\0\0\0" for ids in want]


def test_samples_of_many_tasks_are_small(spark):
    rows = spark.range(0, 20_000, numPartitions=40)
    kept = rows.orderBy(F.xxhash64("id"), "id").limit(100).collect()
    assert sampled(rows, "id", 100).collect() == kept and sampled(rows, "id", 30_000).count() == 20_000
