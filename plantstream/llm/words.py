"""Words of whole Arrow batches as arrays: where they stand, which text holds them, and their hashes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from plantstream.llm.batches import utf8

_ODD = 0x9E3779B97F4A7C15
#: A to Z to lower case, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Words end at blanks and ASCII control spaces, and nowhere else.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Words of ASCII letters, digits and everything beyond ASCII.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


@dataclass
class Words:
    """Words first[i] to first[i + 1] belong to text i; word j is data[starts[j]:ends[j]]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The number of the text that holds each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def words_of(column: pa.Array, kind: np.ndarray = NOT_SPACE, lower: bool = False) -> Words:
    """The words of all texts: longest runs of bytes for which kind is true."""
    data, cuts = utf8(column)
    if lower:
        data = LOWER[data]
    inside = kind[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[cuts] = False
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, cuts))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def grown(base: int) -> np.ndarray:
        out = np.full(size, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return grown(_ODD), grown(pow(_ODD, -1, 1 << 64))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


def mixed(values: np.ndarray) -> np.ndarray:
    """Bits of 64-bit values stirred, so that each depends on all."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hashed(words: Words) -> np.ndarray:
    """A 64-bit hash of each word, the same in every task."""
    if len(words.starts) == 0:
        return np.zeros(0, np.uint64)
    size = 1 << max(20, int(len(words.data)).bit_length())
    up, down = _powers(size)
    values = _letters()[words.data] * up[: len(words.data)]
    edges = np.empty(2 * len(words.starts), np.int64)
    edges[::2], edges[1::2] = words.starts, words.ends
    if edges[-1] == len(values):
        values = np.append(values, np.uint64(0))
    return mixed(np.add.reduceat(values, edges)[::2] * down[words.starts])


def phrases(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the size words that begin at each word; the last size - 1 words begin none."""
    count = max(0, len(hashes) - size + 1)
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = out * np.uint64(_ODD) + hashes[k : k + count]
    return mixed(out)
