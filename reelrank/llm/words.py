"""Words and word shingles as 64-bit hashes, for use inside Arrow tasks."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

# A task's word cache is emptied at this size, so its memory does not grow with the input.
CACHE_LIMIT = 200_000
_MIX_A = np.uint64(0x9E3779B97F4A7C15)
_MIX_B = np.uint64(0xBF58476D1CE4E5B9)
_MIX_C = np.uint64(0x94D049BB133111EB)


class WordHashes(dict):
    """Maps a word to a 64-bit hash, computing each word once."""

    def __missing__(self, word: bytes | str) -> int:
        data = word.encode("utf-8", "replace") if isinstance(word, str) else word
        value = int.from_bytes(blake2b(data, digest_size=8).digest(), "little")
        if len(self) >= CACHE_LIMIT:
            self.clear()
        self[word] = value
        return value

    def of(self, words: list) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_B
    x = (x ^ (x >> np.uint64(27))) * _MIX_C
    return x ^ (x >> np.uint64(31))


def lower_words(text: str | None) -> list[bytes]:
    """Maximal runs without ASCII white space, with A-Z in lower case."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def shingle_set(words: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words; a shorter text is one run."""
    n = len(words)
    if n == 0:
        return words
    width = min(width, n)
    runs = np.full(n - width + 1, width, np.uint64)
    for i in range(width):
        runs = mix(runs * _MIX_A + words[i : n - width + 1 + i])
    return np.unique(runs)
