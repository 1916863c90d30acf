"""Word shingles of whole texts as sorted 64-bit hashes."""

from __future__ import annotations

from hashlib import blake2b

import numpy as np

ODD = np.array(
    [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63],
    dtype=np.uint64,
)


def _digest(data: bytes) -> int:
    return int.from_bytes(blake2b(data, digest_size=8).digest(), "little")


class WordHashes(dict):
    """Hashes of the words met so far; emptied when it holds ``most`` of them."""

    def __init__(self, most: int = 100_000):
        super().__init__()
        self.most = most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        self[word] = value = _digest(word)
        return value


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingle_set(text: str | None, words: WordHashes, size: int = 5) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of ``text``.

    Words are runs of anything but space, tab, line feed, vertical tab, form
    feed and carriage return, with A-Z in lower case.  A text of fewer words
    has its whole word sequence as its one shingle; null or blank text has none.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.uint64)
    if len(found) < size:
        return np.array([_digest(b" ".join(found))], np.uint64)
    hashes = np.fromiter(map(words.__getitem__, found), np.uint64, len(found))
    n = len(found) - size + 1
    total = hashes[:n] * ODD[0]
    for i in range(1, size):
        total = mix(total) + hashes[i : i + n] * ODD[i]
    return np.unique(mix(total))
