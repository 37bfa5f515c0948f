"""Language identification by cross-parsing entropy.

For each language, a suffix automaton of labelled text finds the longest match from any position of a
new text. The text is parsed into such matches, one after the other; the language that needs the
fewest phrases, each weighed by the bits that name a place in its labelled text, wins.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plantstream.llm.batches import held_out, utf8, with_text_columns
from plantstream.sources.tables import read_table

#: Labelled texts for each language at most, and the characters learned from each.
SAMPLE_TEXTS, SAMPLE_LENGTH = 96, 400
#: Pieces that are taken from a longer text, evenly from its start to its end.
SAMPLE_PIECES = 8
#: Symbols of a long text that are parsed side by side with its others; phrases run on from one lane into the next.
LANE = 1024
UNKNOWN = "und"


def _symbols(data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters, with one zero for all that stands between two words, and each text's end."""
    letter = ((data >= 97) & (data <= 122)) | (data >= 128)
    before = np.zeros(len(data) + 1, bool)
    before[1:] = letter
    before[cuts] = False
    keep = letter | before[:-1]
    return np.where(letter, data, 0)[keep], np.append(0, np.cumsum(keep))[cuts]


def suffix_automaton(text: bytes) -> list[dict[int, int]]:
    """The next state by symbol, for each state; from the first, exactly the substrings can be read."""
    following: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in text:
        state, p = len(following), last
        following.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and symbol not in following[p]:
            following[p][symbol] = state
            p = link[p]
        if p >= 0:
            q = following[p][symbol]
            if length[q] == length[p] + 1:
                link[state] = q
            else:
                copy = len(following)
                following.append(dict(following[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and following[p].get(symbol) == q:
                    following[p][symbol] = copy
                    p = link[p]
                link[q] = link[state] = copy
        last = state
    return following


class Languages:
    """Automata of all languages in one table: 4 * next state's row + phrases that ended, by symbol."""

    def __init__(self, samples: tuple[tuple[str, bytes], ...]):
        self.names = [name for name, _ in samples]
        self.bits = np.array([np.log2(len(text) + 2) for _, text in samples])
        seen = sorted({0}.union(*(text for _, text in samples)))
        self.code = np.full(256, len(seen))
        self.code[seen] = np.arange(len(seen))
        width = len(seen) + 1
        tables, self.roots, base = [], [], 0
        for _, text in samples:
            automaton = suffix_automaton(text)
            # Where no match goes on, its phrase ends and the symbol begins the next one.
            start = np.full(width, 4 * base * width + 1)
            for symbol, state in automaton[0].items():
                start[self.code[symbol]] = 4 * (base + state) * width
            table = np.tile(start + 1, (len(automaton), 1))
            table[0] = start
            rows = np.repeat(np.arange(len(automaton)), [len(x) for x in automaton])
            symbols = self.code[[symbol for x in automaton for symbol in x]]
            table[rows, symbols] = 4 * (base + np.array([state for x in automaton for state in x.values()])) * width
            tables.append(table)
            self.roots.append(base * width)
            base += len(automaton)
        self.table = np.concatenate(tables).ravel().astype(np.int32 if 4 * base * width < 1 << 31 else np.int64)

    def phrases(self, symbols: np.ndarray, cuts: np.ndarray, lane: int = LANE) -> np.ndarray:
        """The phrases that each text needs in each language; ``lane`` changes the speed alone."""
        lengths = np.diff(cuts)
        lanes = -(-lengths // lane)
        text = np.repeat(np.arange(len(lengths)), lanes)
        within = np.arange(lanes.sum()) - np.repeat(np.cumsum(lanes) - lanes, lanes)
        begin = np.repeat(cuts[:-1], lanes) + lane * within
        size = np.minimum(lane, np.repeat(cuts[1:], lanes) - begin)
        codes = self.code[symbols].astype(np.int32)
        order = np.argsort(-size, kind="stable")
        longest_first = begin[order]
        start = np.tile(np.array(self.roots, self.table.dtype)[:, None], len(begin))
        state, count = start.copy(), np.zeros((len(self.names), len(begin)), np.int32)
        active = np.searchsorted(-size[order], -np.arange(lane), side="left")
        for step in range(int(size.max()) if len(size) else 0):
            now = active[step]
            found = self.table[state[:, :now] + codes[longest_first[:now] + step]]
            count[:, :now] += found & 3
            state[:, :now] = found >> 2
        end, ended = np.empty_like(state), np.empty_like(count)
        end[:, order], ended[:, order] = state, count
        self._run_on(codes, begin, size, text, within > 0, start, end, ended)
        return 1 + np.stack([np.bincount(text, one, len(lengths)) for one in ended], axis=1)

    def _run_on(self, codes: np.ndarray, begin: np.ndarray, size: np.ndarray, text: np.ndarray, follows: np.ndarray,
                start: np.ndarray, end: np.ndarray, count: np.ndarray) -> None:
        """Begin each lane in the state in which the one before it ends, and correct its end and count.

        Two parses of a lane mostly agree after a few symbols, and then for good. Where they don't, as in a text
        of one repeated letter, its lanes are corrected one after the other.
        """
        every = False
        while True:
            behind = np.zeros(start.shape, bool)
            behind[:, 1:] = follows[1:] & (start[:, 1:] != end[:, :-1])
            language, at = np.nonzero(behind)
            if not len(at):
                return
            if every:
                _, first = np.unique(language * (text[-1] + 1) + text[at], return_index=True)
                language, at = language[first], at[first]
            every = True
            old, new = start[language, at], end[language, at - 1]
            start[language, at] = new
            step = 0
            while len(at):
                symbol = codes[begin[at] + step]
                before, after = self.table[old + symbol], self.table[new + symbol]
                count[language, at] += (after & 3) - (before & 3)
                old, new = before >> 2, after >> 2
                step += 1
                over = (step == size[at]) & (old != new)
                end[language[over], at[over]] = new[over]
                on = ~over & (old != new)
                language, at, old, new = language[on], at[on], old[on], new[on]


@lru_cache(maxsize=2)
def languages(samples: tuple[tuple[str, bytes], ...]) -> Languages:
    """Built once in each worker."""
    return Languages(samples)


def learn_languages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
    texts: int = SAMPLE_TEXTS, length: int = SAMPLE_LENGTH, pieces: int = SAMPLE_PIECES,
) -> tuple[tuple[str, bytes], ...]:
    """Labelled text of each language from at most so many rows, none of them held out.

    Texts of up to ``length`` characters are learned whole, and longer ones by ``pieces`` that lie evenly between
    their start and end and have that length together. Rows are taken by the hash of their id. Rows without text or language teach nothing; without any,
    no language is learned.
    """
    labelled = docs.where(~held_out(id_column)).where(F.col(language_column).isNotNull() & F.col(text_column).isNotNull())
    first = Window.partitionBy("language").orderBy("order", "id")
    chosen = (
        labelled.select(F.col(id_column).alias("id"), F.col(language_column).alias("language"),
                        F.xxhash64(id_column).alias("order"))
        .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= texts).select("id")
    )
    ids = [row.id for row in chosen.collect()]
    text, piece = F.col(text_column), length // pieces
    spread = F.transform(F.sequence(F.lit(0), F.lit(pieces - 1)), lambda number: F.substring(
        text, (1 + F.floor(number * (F.char_length(text) - piece) / max(1, pieces - 1))).cast("int"), F.lit(piece)))
    learned = F.when(F.char_length(text) <= length, text).otherwise(F.array_join(spread, " "))
    rows = labelled.where(F.col(id_column).isin(ids)).select(F.col(language_column), F.lower(learned)).collect()
    samples: dict[str, list[str]] = {}
    for language, text in sorted(rows):
        samples.setdefault(language, []).append(text)
    out = []
    for language, found in samples.items():
        data = np.frombuffer(" ".join(found).encode(), np.uint8)
        symbols, _ = _symbols(data, np.array([0, len(data)]))
        if symbols.any():
            out.append((language, symbols.astype(np.uint8).tobytes()))
    return tuple(out)


def _has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def identify_language(
    docs: DataFrame, samples: tuple[tuple[str, bytes], ...], text_column: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Each row with lang_pred, the likeliest language, and score, from 0 to 1.

    samples come from learn_languages. Texts that are null or have no letter are "und" with score 0,
    and so are all texts if no language was learned. score is 0.5 if a second language needs equally
    few phrases. keep names the input columns to return, all by default.
    """

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        texts = batch.column(text_column).cast(pa.string()).fill_null("")
        symbols, cuts = _symbols(*utf8(pc.utf8_lower(texts)))
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if samples:
            model = languages(samples)
            bits = model.phrases(symbols, cuts) * model.bits
            ordered = np.sort(bits, axis=1)
            best, second = ordered[:, 0], ordered[:, min(1, len(samples) - 1)]
            # Only texts with bytes beyond ASCII may hold letters or none without the other.
            plain = np.append(0, np.cumsum((symbols > 0) & (symbols < 128)))[cuts]
            known = np.diff(plain) > 0
            for row in np.flatnonzero(~known & (np.diff(cuts) > 0)):
                known[row] = _has_letter(texts[int(row)].as_py())
            names[known] = np.array(model.names, object)[np.argmin(bits, axis=1)][known]
            scores[known] = (second / np.maximum(best + second, 1e-9))[known]
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(scores)}

    return with_text_columns(docs, text_column, "lang_pred string, score double", compute, keep)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of each document; a third of them taught the model nothing."""
    docs = read_table(spark, folder, "documents")
    found = identify_language(docs.select("doc_id", "text"), learn_languages(docs), keep=["doc_id"])
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
