"""Word shingles of whole texts as 64-bit numbers."""

from __future__ import annotations

import numpy as np
import xxhash

WORD_SEEDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                       0xA0761D6478BD642F], dtype=np.uint64)
#: Memory for the numbers of known words, and what a word takes besides its own bytes.
KEPT_BYTES = 40_000_000
WORD_BYTES = 170


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class WordNumbers(dict):
    """A 64-bit number for every word (bytes); emptied when it takes ``KEPT_BYTES``, which bounds a worker's memory."""

    used = 0

    def __missing__(self, word: bytes) -> int:
        self.used += len(word) + WORD_BYTES
        if self.used > KEPT_BYTES:
            self.clear()
            self.used = len(word) + WORD_BYTES
        number = self[word] = xxhash.xxh64_intdigest(word)
        return number

    def of(self, text: str | None) -> np.ndarray:
        """Numbers of the words of a text in order: A-Z in lower case, cut at blanks and the controls 09 to 0D."""
        words = (text or "").encode().lower().split()
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct shingles of ``size`` words; with fewer words the whole sequence is one, without any none is."""
    size = min(size, len(words))
    if not size:
        return words
    joined = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        joined = mixed(joined * WORD_SEEDS[0] + words[i:len(words) - size + 1 + i])
    return np.unique(joined)
