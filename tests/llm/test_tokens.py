"""Token counts, files and packing against the tokenizer libraries, on the odd tables and made-up texts."""

from __future__ import annotations

import os
import zlib
from array import array

import pytest
import sentencepiece
from tokenizers import Tokenizer

from plantstream.llm import encoding, packing, token_counts, token_files
from plantstream.llm.encoding import encoder, tokenizer_file
from plantstream.llm.batches import shared_folder

#: Made up: blanks of all kinds, special strings, marks beyond ASCII, and no text at all.
TEXTS = ["", " ", None, "  a  b \n c\t d <|endoftext|>  x", "a  b \n c\t d\n\n  e ", "é   x  <|endoftext|> y", " a", "É ́x",
         "It's Fine. it's, fine., ok.\nNext line,\nend.\n", "\n", "ŉ. ΑΣ. ½, x²,", "don't.\r\n\r\nStop , now .",
         "Upper <|ENDOFTEXT|> case", "mixed<|EndOfText|>.",
         "ANKARA BELEDİYESİ. İ, Çankaya'nın İLİ., é. ñ,",
         "Ende*** ende, ÉCOLE!! école$$$, ¡olé!... 'l'été' x'); x' ²%% µ## ÿ. <=> a-b--\nc*** ***"]


@pytest.fixture(scope="module")
def docs(spark, odd):
    given = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    made_up = spark.createDataFrame([(10_000_000 + k, text) for k, text in enumerate(TEXTS)], given.schema)
    return given.union(made_up)


@pytest.fixture(scope="module")
def texts(docs):
    return {row.doc_id: row.text or "" for row in docs.collect()}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_equals_library(texts, name):
    library, given = Tokenizer.from_file(tokenizer_file(name)), list(texts.values())
    want = [array("I", one.ids).tobytes() for one in library.encode_batch(given, add_special_tokens=False)]
    assert encoder(tokenizer_file(name)).encode(given) == want


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_in_use_are_remembered(monkeypatch, name):
    monkeypatch.setattr(encoding, "REMEMBERED", 40)
    one, encoded = encoding.Encoder(tokenizer_file(name)), []
    encode = one.later.encode
    one.later.encode = lambda word: encoded.append(word.strip()) or encode(word)
    # Made-up words: one that all texts share, with and without marks, and new ones that fill the table again and again.
    given = [f"first shared shared*** {' '.join(f'new{k}x{n}' for n in range(9))}" for k in range(30)]
    assert one.encode(given) == [array("I", ids.ids).tobytes() for ids in one.library.encode_batch(given, add_special_tokens=False)]
    assert encoded.count("shared") == 1 and len(encoded) == 1 + 30 * 9
    assert len(one.later) + len(one.later.older) < 80


def test_counts_of_spliced_chunks(texts):
    path = tokenizer_file("piece_bpe_32k.model")
    # Without a blank for long, the overlap must be widened.
    given = [*texts.values(), "a" * 5000 + " b  c\n d" * 900 + "é" * 3000, " x" * 3000]
    want = [len(ids) for ids in sentencepiece.SentencePieceProcessor(model_file=path).encode(given)]
    assert token_counts.counter(path).counts(given, 300, 8) == want == token_counts.counter(path).counts(given)


def test_count_tokens(docs, texts):
    found = token_counts.count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"]).collect()
    assert {row.doc_id: row.n_bytes for row in found} == {k: len(text.encode()) for k, text in texts.items()}


def test_files_give_back_all_ids(spark, docs, texts):
    name = tokenizer_file("byte_bpe_50k.json")
    path = f"{shared_folder(spark)}/token-file-test-{os.getpid()}"
    token_files.write_tokens(docs, path, name, end_id=2)
    start = 0
    want = {}
    for doc_id in sorted(texts):
        ids = encoder(name).encode([texts[doc_id]])[0] + array("I", [2]).tobytes()
        want[doc_id] = (start, ids)
        start += len(ids) // 4
    assert {row.id: (row.start, bytes(row.ids)) for row in token_files.read_tokens(spark, path).collect()} == want
    some = [3, 10_000_003, -1]
    found = token_files.read_tokens(spark, path, some).collect()
    assert {row.id: (row.start, bytes(row.ids)) for row in found} == {k: want[k] for k in some[:2]}


def test_packing_keeps_every_id_once(docs, texts):
    name = tokenizer_file("word_bpe_49k.json")
    sequences: dict[int, list] = {}
    held: dict[int, list] = {}
    for row in packing.pack_documents(docs, name, end_id=1).collect():
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
        held.setdefault(row.doc_id, []).append((row.start, bytes(row.ids), row.doc_tokens))
        assert len(row.ids) == 4 * row.length
    for doc_id, text in texts.items():
        pieces = sorted(held[doc_id])
        ids = b"".join(piece[1] for piece in pieces)
        assert ids == encoder(name).encode([text])[0] + array("I", [1]).tobytes()
        assert {piece[2] for piece in pieces} == {len(ids) // 4}
        assert [piece[0] for piece in pieces] == [sum(len(x[1]) for x in pieces[:k]) // 4 for k in range(len(pieces))]
    total = 0
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_TOKENS
        total += at
    assert total > 0.98 * len(sequences) * packing.SEQUENCE_TOKENS


def test_packed_costs_are_balanced():
    pieces = packing.packed([900, 100, 800, 200, 700, 300, 600, 400] * 20)
    costs: dict[int, float] = {}
    for _, _, length, sequence in pieces:
        costs[sequence] = costs.get(sequence, 0) + packing.cost(length)
    assert max(costs.values()) < 1.3 * min(costs.values())


def test_empty_tables(spark, docs):
    none = docs.where("false")
    assert packing.pack_documents(none, tokenizer_file("word_bpe_49k.json"), end_id=1).isEmpty()
    path = f"{shared_folder(spark)}/empty-token-file-test-{os.getpid()}"
    token_files.write_tokens(none, path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    assert token_files.read_tokens(spark, path).isEmpty()


def test_checksums(spark, sf001):
    row = packing.packed_documents(spark, sf001).where("start = 0 and length = doc_tokens").orderBy("doc_id").first()
    text = spark.read.parquet(f"{sf001}/documents.parquet").where(f"doc_id = {row.doc_id}").first().text
    ids = encoder(tokenizer_file("word_bpe_49k.json")).encode([text])[0] + array("I", [1]).tobytes()
    assert row.ids_crc32 == zlib.crc32(ids)
