"""Word shingles of a text as 64-bit hashes, computed on its bytes."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1  # odd, so that its powers have inverses modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)
# bytes of a word, A-Z as a-z; white space is the space and the characters 9 to 13
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32
LOWER += 1
IS_WORD = np.ones(256, dtype=bool)
IS_WORD[[32, *range(9, 14)]] = False


class Powers:
    """Powers of ``BASE`` and of its inverse, as many as the longest text so far needed."""

    up = down = np.ones(1, dtype=np.uint64)

    @classmethod
    def for_size(cls, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > len(cls.up):
            steps = np.ones(max(size, 2 * len(cls.up)), dtype=np.uint64)
            steps[1:] = BASE
            cls.up = np.multiply.accumulate(steps)
            steps[1:] = INVERSE
            cls.down = np.multiply.accumulate(steps)
        return cls.up, cls.down


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread what differs in any bit over all bits."""
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ hashes >> np.uint64(32)


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word, in order: its bytes as digits of a number in base ``BASE``."""
    data = np.frombuffer(f" {text} ".encode(), dtype=np.uint8)
    inside = IS_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = Powers.for_size(len(data))
    total = np.cumsum(LOWER[data] * up[:len(data)], dtype=np.uint64)
    return mix((total[ends - 1] - total[starts - 1]) * down[starts])


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``words`` words; of the whole sequence, if it is shorter."""
    hashes = word_hashes(text or "")
    size = min(words, len(hashes))
    if not size:
        return hashes
    runs = np.full(len(hashes) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        runs = runs * np.uint64(BASE) + hashes[i:len(hashes) - size + 1 + i]
    return np.unique(mix(runs))


def set_key(shingles: np.ndarray) -> int:
    """One number that equal sets share, as a signed 64-bit integer."""
    return int(mix((mix(shingles + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(shingles)))[None])[:1].view(np.int64)[0])
