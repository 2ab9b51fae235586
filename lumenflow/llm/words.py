"""Words, their hashes and word shingles, the same for every operator that compares texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return; A-Z count as a-z.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash

SHINGLE_WORDS = 5
_SPACE = b" \t\n\x0b\f\r"
#: Parts of a text that end with a word, so a long text takes little more memory than a short one.
_PART = re.compile(b"(?s).{1,65536}[^" + _SPACE + b"]*")
_STEP = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)


def split_words(text: str | None) -> list[bytes]:
    """Lower-cased words of ``text`` in UTF-8; none for a missing or blank text."""
    return text.encode("utf-8", "replace").lower().split() if text else []


class WordHashes(dict):
    """64-bit hash by word. Forgets everything once it holds ``limit`` words, so memory stays bounded."""

    def __init__(self, limit: int = 300_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> _HALF)) * _STEP
    return values ^ (values >> _HALF)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values; faster than numpy's own function on short arrays."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(count - 1, base, np.uint64)])


_BASE = 0x5851F42D4C957F2D
_INVERSE = pow(_BASE, -1, 1 << 64)
_UP, _DOWN = _powers(_BASE, 1 << 17), _powers(_INVERSE, 1 << 17)
_IS_SPACE = np.isin(np.arange(256), list(_SPACE))
_LETTERS = mix(mix(np.arange(1, 257, dtype=np.uint64) * _STEP))


def word_hashes(text: str | bytes | None) -> np.ndarray:
    """64-bit hash of every word of a text, in order, without a Python object per word.

    A word's hash is a polynomial over its bytes, taken as the difference of two running sums over the text.
    """
    if isinstance(text, str):
        text = text.encode("utf-8", "replace")
    out = [np.empty(0, np.uint64)]
    for part in _PART.findall(text.lower()) if text else ():
        data = np.frombuffer(part, np.uint8)
        space = np.ones(len(data) + 2, bool)
        space[1:-1] = _IS_SPACE[data]
        edges = np.flatnonzero(space[1:] != space[:-1])
        starts, ends = edges[::2], edges[1::2]
        # Only a very long word makes a part longer than the tables.
        up, down = (_UP, _DOWN) if len(data) <= len(_UP) else (_powers(_BASE, len(data)), _powers(_INVERSE, len(data)))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_LETTERS[data] * up[:len(data)], out=sums[1:])
        out.append(mix((sums[ends] - sums[starts]) * down[starts]))
    return np.concatenate(out)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words, given the words' hashes."""
    n = len(hashes) - length + 1
    if n <= 0 or length <= 0:
        return np.empty(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = mix(out + hashes[i:i + n])
    return out


def shingle_set(hashes: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct shingles of a text. A text with fewer words is one shingle; no words, no shingle."""
    return distinct(run_hashes(hashes, min(length, len(hashes))))
