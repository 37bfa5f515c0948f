"""Benchmark passages and chats against brute force; languages and quality by held-out accuracy."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from plantstream.llm import chat, decontaminate, language, quality

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = str.maketrans(LETTERS, LETTERS.lower())
ITEM = "Alpha beta, gamma delta; epsilon zeta eta theta iota kappa lambda mu nu xi"


@pytest.fixture(scope="module")
def benchmark(spark):
    # Made up: a long item, short ones, one twice, one without words and one without text.
    return spark.createDataFrame([("10", ITEM), ("9", "only Three words"), ("9", "only three words"), ("8", "été"), ("7", "?!"),
                                  ("6", None), ("5", ITEM + " omicron")], "item_id string, text string")


@pytest.mark.parametrize("block", [100_000, 1])
def test_passages(spark, odd, benchmark, monkeypatch, block):
    """All benchmark windows at once, and in blocks of one item."""
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", block)
    made_up = [None, "", ITEM.upper(), f"x-{ITEM}\n{ITEM}", "only three", "words only three words only three words", "été Été",
               "alpha beta " * 400, "pad " * 600 + ITEM + " omicron"]
    docs = spark.createDataFrame([(k, text, "given") for k, text in enumerate(made_up)], "doc_id long, text string, items string")
    windows: dict[tuple, set] = {}
    for item in benchmark.collect():
        words = WORD.findall((item.text or "").translate(LOWER))
        for k in range(max(1, len(words) - 12)) if words else []:
            windows.setdefault(tuple(words[k : k + 13]), set()).add(item.item_id)
    for row in decontaminate.mark_passages(docs, benchmark).collect():
        words, hit, items = WORD.findall((row.text or "").translate(LOWER)), set(), set()
        for window, held in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    items |= held
        assert row.n_words == len(words) and row["items"] == sorted(items)
        assert {k for span in row.hit_spans for k in range(span.first, span.last)} == hit


def test_benchmark_blocks_come_one_at_a_time(spark, benchmark, monkeypatch):
    """The marks of a block are written before the tables of the next one are built."""
    steps, build, write = [], decontaminate.WindowSearch.__init__, decontaminate.checkpointed
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", 1)
    monkeypatch.setattr(decontaminate.WindowSearch, "__init__", lambda *given: steps.append("build") or build(*given))
    monkeypatch.setattr(decontaminate, "checkpointed", lambda df: steps.append("write") or write(df))
    decontaminate.mark_passages(spark.createDataFrame([(1, ITEM)], "doc_id long, text string"), benchmark)
    assert len(steps) > 2 and steps == ["build", "write"] * (len(steps) // 2)


def test_languages(spark, sf001, odd):
    found = language.document_languages(spark, odd).join(spark.read.parquet(f"{odd}/documents.parquet"), "doc_id").collect()
    told = [row.lang_pred == row.lang for row in found if row.held_out and row.lang and row.text]
    assert sum(told) > 0.95 * len(told)
    assert all(0 <= row.score <= 1 and (row.text is not None or row.lang_pred == "und") for row in found)


def test_texts_without_letters(spark):
    samples = (("a", b"the cat sat on the mat"), ("b", "größer äußerst".encode()))
    docs = spark.createDataFrame([(1, "12 ?! “…”"), (2, "The cat"), (3, "GRÖSSE äußerst"), (4, None), (5, "")], "doc_id int, text string")
    found = {row.doc_id: row.lang_pred for row in language.identify_language(docs, samples).collect()}
    assert found == {1: "und", 2: "a", 3: "b", 4: "und", 5: "und"}
    assert {row.lang_pred for row in language.identify_language(docs, ()).collect()} == {"und"}


def test_suffix_automaton_reads_all_substrings():
    text = b"abcbcabab"
    automaton = language.suffix_automaton(text)

    def reads(word: bytes) -> bool:
        state = 0
        for symbol in word:
            if symbol not in automaton[state]:
                return False
            state = automaton[state][symbol]
        return True

    for first in range(len(text)):
        for last in range(first, len(text)):
            assert reads(text[first : last + 1])
    assert not reads(b"aa") and not reads(b"cc")


def _plain_phrases(text: bytes, sample: bytes) -> int:
    """Longest matches one after the other; a symbol that the sample lacks is a phrase, and opens the next one."""
    found, at = 0, 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        found, at = found + 1, end
    return found + (not text or text[-1:] not in sample)


def test_phrases_match_plain_parsing():
    draw = np.random.default_rng(5)
    samples = (("a", b"abcabcaabbccaaa\0cab\0aaab"), ("b", bytes(draw.choice(list(b"abc\0"), 200).tolist())))
    # Made-up texts; in the long ones of one letter, parses that begin at different places never meet.
    texts = [b"", b"a", b"x", b"a" * 500, b"b" * 331 + b"x", b"ab" * 200] + [
        bytes(draw.choice(list(b"abcx\0"), int(size), p=[.4, .3, .2, .02, .08]).tolist()) for size in draw.integers(0, 300, 40)]
    model, cuts = language.Languages(samples), np.append(0, np.cumsum([len(text) for text in texts]))
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    want = [[_plain_phrases(text, sample) for _, sample in samples] for text in texts]
    for lane in (1, 2, 7, 64, 1024):
        assert model.phrases(symbols, cuts, lane).tolist() == want


def test_languages_are_learned_from_whole_texts(spark):
    # Made-up texts: a short one, and a long one whose words change from start to end.
    words = " ".join(chr(97 + place // 40) * 9 for place in range(1000))
    rows = [(place, ("short text", words)[place % 2], ("short", "long")[place % 2]) for place in range(30)]
    learned = dict(language.learn_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string")))
    assert set(learned["short"].split(b"\0")) == {b"short", b"text"}
    # Eight places from the first word to the last.
    assert set(learned["long"]) - {0} >= {97, 97 + 24} and len(set(learned["long"]) - {0}) >= 8


def test_quality(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = quality.document_quality(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    told = [row.predicted == row.quality for row in found if row.held_out and row.quality is not None]
    assert sum(told) > 0.9 * len(told)


def test_quality_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (4, "y " * 100_000)], "doc_id int, text string")
    labels = spark.createDataFrame([], "doc_id int, quality int")
    featured = quality.with_features(docs, keep=["doc_id"])
    network = quality.learn_quality(featured, labels)
    assert [row.score for row in quality.score_quality(featured, network).collect()] == [0.5] * 4


def test_layouts(spark):
    # Made-up chats in every layout, one of them unknown.
    records = [
        '{"messages":[{"role":"user","content":"a<|im_end|>\\n"},{"content":"b","role":"assistant"}]}',
        '{"conversations":[{"from":"human","value":"x"},{"from":"gpt","value":3}]}',
        '{"instruction":"do","input":"","output":"done"}', '{"prompt":"p","completion":null}', '{"odd":1}',
        '{"role":null,"text":"<\\\\|s </s>[INST]","turn":3}',
        '{"id":"x","messages":[{"role":"user","content":"q","name":"n"}]}', '{"instruction":"do","output":"done"}', '{"messages":"text"}',
    ]
    given = spark.createDataFrame(list(enumerate(records)), "id int, record string").select("id", F.parse_json("record").alias("record"))
    turns = chat.canonical_turns(given, "id", "record")
    chats = chat.format_chats(turns, "id").select(
        "id", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    assert {row.id: ([tuple(turn) for turn in row.turns], row.loss) for row in chats.collect()} == {
        0: ([("user", "a<|im_end|>\n"), ("assistant", "b")], "b"),
        1: ([("user", "x"), ("assistant", "3")], "3"),
        2: ([("user", "do"), ("assistant", "done")], "done"),
        3: ([("user", "p"), ("assistant", "")], ""),
        4: ([], ""),
        5: ([("", "<\\|s </s>[INST]")], ""),
        6: ([("user", "q")], ""), 7: ([("user", "do"), ("assistant", "done")], "done"), 8: ([], ""),
    }
