"""Words as 64-bit hashes, computed inside Python workers."""

from __future__ import annotations

import numpy as np
import xxhash


class WordHashes(dict):
    """Hash of each word (UTF-8 bytes), remembered; forgets all once ``limit`` are held."""

    def __init__(self, limit: int = 200_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


#: Odd multipliers that tell the places of words in a sequence apart.
_PLACE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers (multiply and xor-shift)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash per run of ``length`` consecutive words, by doubling run lengths."""
    count = len(words) - length + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out, done, block, size = None, 0, words, 1
    while True:
        if length & size:
            piece = block[done:done + count]
            out = mix(piece) if out is None else mix(out * _PLACE + piece)
            done += size
        if done == length:
            return out
        block = mix(block[:-size] * _PLACE + block[size:])
        size *= 2
