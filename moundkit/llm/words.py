"""Words and word shingles of a text as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

# Words remembered with their hash; beyond it the memory starts anew.
REMEMBERED_WORDS = 400_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class WordHashes(dict):
    """64-bit hash of each word (bytes), computed once for a word that comes again."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread differences in any bit over all 64."""
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, hashes: WordHashes, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's runs of ``width`` words.

    Words are lower-cased (A-Z) and end at ASCII white space, as ``bytes``
    splits and lower-cases. A text of fewer words is one shingle of all its
    words; a text without words has none.
    """
    words = hashes.of((text or "").encode("utf-8", "surrogatepass").lower().split())
    width = min(width, len(words))
    if not width:
        return words
    count = len(words) - width + 1
    runs = np.full(count, width, np.uint64)
    for at in range(width):
        runs = runs * _FACTOR + words[at:at + count]
    return np.unique(mixed(runs))


# Letters, digits and all bytes beyond ASCII stay; the others become spaces.
_SPACED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, lower-cased from A to Z."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(_SPACED).split()
