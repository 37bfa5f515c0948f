"""Token ids of whole texts as the tokenizers library gives them, with repeated words encoded once."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from string import punctuation

#: Words that a worker remembers at most; those used since the last half of them are kept.
REMEMBERED = 1_200_000
#: First words and marks, which few texts have of their own.
REMEMBERED_ALONE = 1 << 16
#: How byte-level vocabularies write a blank.
_BYTE_BLANK = "Ġ"
_MARKS = frozenset(punctuation)
_BEYOND_LATIN = re.compile("[^\x00-\xff]")
_WORD_AHEAD = re.compile(r"(?= \S)")
_OTHER_BLANK = re.compile(r"[ \n](?!\S)")


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class WordIds(dict[str, bytes]):
    """The ids of words; a word that isn't known yet is encoded and remembered.

    ``alone`` encodes a word, behind ``blank`` where it needs one. ``older`` has words known before, to look up first.
    """

    def __init__(self, alone: Callable[[str], bytes], encode: Callable[[str], bytes], blank: str, older: dict[str, bytes]):
        self.alone, self.encode, self.blank, self.older = alone, encode, blank, older

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            # Marks after a letter are tokens of their own, so the word before them is enough. Some letters beyond these
            # end in a combining mark once they are normalized, which joins the marks.
            stem = word.rstrip(punctuation) if word[-1:] in _MARKS else ""
            if stem[-1:].isalpha() and stem[-1] < "\u0100":
                ids = self[stem] + self.alone(word[len(stem):])
            else:
                # A line break stands for itself, not behind a blank.
                ids = self.encode(word if word[:1] == "\n" else self.blank + word)
        self[word] = ids
        return ids

    def renewed(self) -> WordIds:
        """An empty table that takes over the words of this one as they are used."""
        self.older = {}
        return WordIds(self.alone, self.encode, self.blank, self)


class Encoder:
    """Encodes texts without added special tokens; ids are little-endian unsigned 32-bit integers.

    Two kinds of tokenizer never join what stands before a blank with the word after it: byte-level
    ones, where the blank belongs to the word, and those that drop white space. For these the parts
    are encoded separately and remembered. All others, and texts that hold special tokens, are
    encoded whole.
    """

    def __init__(self, path: str):
        # Tasks already keep every core busy.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        rules = json.loads(Path(path).read_text(encoding="utf-8"))
        self.special = [token["content"] for token in rules["added_tokens"]]
        split = rules["pre_tokenizer"] or {}
        self.keeps_blanks = (
            split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"]
            and not rules["normalizer"]
        )
        first = (split.get("pretokenizers") or [{}])[0]
        drops_blanks = (
            first.get("behavior") == "Removed" and first.get("invert") and not self.library.encode(" ").ids
            and not any(step["type"] in ("Prepend", "Strip") for step in (rules["normalizer"] or {}).get("normalizers", []))
        )
        self.by_word = self.keeps_blanks or bool(drops_blanks)
        self.alone = lru_cache(REMEMBERED_ALONE)(self._ids)
        self.model = self.library.model
        self.later = WordIds(self.alone, *((self._behind_blank, " ") if self.keeps_blanks else (self._ids, "")), {})

    def _ids(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def _behind_blank(self, word: str) -> bytes:
        """The ids of a word behind a blank or line break, for byte-level tokenizers."""
        # ASCII letters are one piece that byte-level rules leave as it is but for the blank, so only the merging remains.
        if word[:1] == " " and word.isascii() and word[1:].isalpha():
            return array("I", [token.id for token in self.model.tokenize(_BYTE_BLANK + word[1:])]).tobytes()
        return self._ids(word)

    def _words(self, text: str) -> list[str] | None:
        """The parts that are encoded separately: the first word, then each later one without its blank."""
        if not self.by_word or any(token in text for token in self.special):
            return None
        if not self.keeps_blanks:
            # Upper and lower case have the same ids, and so has any white space. Only special strings
            # are told apart by case, so lower-casing must not make one.
            if not _BEYOND_LATIN.search(text):
                text = text.lower()
                if any(token in text for token in self.special):
                    return None
            return text.replace("\n", " ").split(" ")
        if _OTHER_BLANK.search(text):
            first, *later = _WORD_AHEAD.split(text)
            return [first, *(word[1:] for word in later)]
        return text.replace("\n", " \n").split(" ")

    def _encoded(self, text: str) -> bytes:
        words = self._words(text)
        if words is None:
            return self._ids(text)
        if len(self.later) > REMEMBERED // 2:
            self.later = self.later.renewed()
        return self.alone(words.pop(0)) + b"".join(map(self.later.__getitem__, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        return [self._encoded(text) for text in texts]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per file and worker."""
    return Encoder(path)
