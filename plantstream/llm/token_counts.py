"""Token counts of whole texts, with huge ones encoded in overlapping chunks.

A chunk may start inside a word, so its first tokens can differ from those of the whole text. Both
chunks of an overlap are cut at a common token boundary that is proven stable: a blank after another
character, where no piece of the vocabulary reaches across. If an overlap has none, it is widened.
"""

from __future__ import annotations

import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from plantstream.llm.batches import with_text_columns
from plantstream.llm.encoding import tokenizer_file
from plantstream.sources.tables import read_table

#: Characters of a chunk, and of the overlap at first. Longer texts than a chunk are huge.
CHUNK, OVERLAP = 1 << 15, 1 << 8
CONTEXT_TOKENS = 4096
_BLANK = "▁"
_WORD_START = re.compile(f"(?<=[^ {_BLANK}]) ")


class TokenCounter:
    """Counts the tokens that a sentencepiece model gives for a text."""

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (self.model.id_to_piece(k) for k in range(self.model.get_piece_size()))
        self.splits_at_blanks = not any(re.search(f"[^{_BLANK}]{_BLANK}", piece) for piece in pieces)

    def counts(self, texts: list[str], chunk: int = CHUNK, overlap: int = OVERLAP) -> list[int]:
        short = [text for text in texts if len(text) <= chunk]
        found = iter([len(ids) for ids in self.model.encode(short, num_threads=1)] if short else [])
        return [next(found) if len(text) <= chunk else self._spliced(text, chunk, overlap) for text in texts]

    def _spliced(self, text: str, chunk: int, overlap: int) -> int:
        if not self.splits_at_blanks:
            return len(self.model.encode(text))
        total, begin, skipped = 0, 0, 0
        while True:
            # The chunk's tokens count from the boundary at begin + skipped up to the next one.
            end, wider = begin + chunk, overlap
            while True:
                last = end + wider >= len(text)
                part = text[begin : end + wider]
                starts = self._starts(part)
                if last:
                    return total + sum(start >= len(part[:skipped].encode()) for start in starts)
                after = text[end : end + wider]
                common = self._common(part, starts, after, end - begin)
                if common is not None:
                    break
                wider *= 2
            low, high = len(part[:skipped].encode()), len(part[: end - begin + common].encode())
            total += sum(low <= start < high for start in starts)
            begin, skipped = end, common

    def _starts(self, part: str) -> list[int]:
        """Where each token begins, in bytes."""
        return [piece.begin for piece in self.model.encode(part, return_type="proto").pieces]

    def _common(self, part: str, starts: list[int], after: str, shared: int) -> int | None:
        """The first stable boundary within the overlap that both chunks have, in characters."""
        left, right = set(starts), set(self._starts(after))
        before = len(part[:shared].encode())
        for match in _WORD_START.finditer(after):
            at = len(after[: match.start()].encode())
            if at in right and before + at in left:
                return match.start()
        return None


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One counter per model and worker."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, model: str, text_column: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Each row with n_bytes (UTF-8) and n_tokens of its text, without begin or end tokens.

    model is the path of a sentencepiece model that every executor can read. Null counts as empty
    and has no tokens. keep names the input columns to return, all by default.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = [text or "" for text in batch.column(text_column).to_pylist()]
        return {
            "n_bytes": pa.array([len(text.encode()) for text in texts], pa.int64()),
            "n_tokens": pa.array(counter(model).counts(texts), pa.int64()),
        }

    return with_text_columns(docs, text_column, "n_bytes long, n_tokens long", compute, keep)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds the context length."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = count_tokens(docs, tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"])
    return counted.withColumn("over_limit", counted["n_tokens"] > CONTEXT_TOKENS)
