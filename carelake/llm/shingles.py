"""Word shingles of texts as 64-bit hashes, computed with numpy on whole texts."""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5
BLOCK_WORDS = 1 << 17
BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values; different inputs keep different outputs."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, extended on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def until(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, 1 << 16)
            inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
            self.up = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, BASE)], dtype=np.uint64)
            self.down = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, inverse)], dtype=np.uint64)
        return self.up, self.down


POWERS = Powers()


def shingle_set(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of a UTF-8 text.

    A to Z are lower-cased and words are separated by ASCII white space. A text with fewer words has its
    whole word sequence as one shingle; a null text and one without words have none.
    """
    words = (text or b"").lower().split()
    last = max(len(words) - width, 0)
    parts = []
    for first in range(0, last + 1 if words else 0, BLOCK_WORDS):
        block = words[first:first + BLOCK_WORDS + width - 1]
        letters = np.frombuffer(b" ".join(block), np.uint8)
        up, down = POWERS.until(len(letters) + 1)
        sums = np.zeros(len(letters) + 1, np.uint64)
        np.cumsum(BYTE_CODES[letters] * up[:len(letters)], out=sums[1:])
        ends = np.cumsum(np.fromiter(map(len, block), np.int64, len(block)) + 1) - 1
        starts = np.r_[0, ends[:-1] + 1]
        stops = ends[width - 1:] if len(block) >= width else ends[-1:]
        starts = starts[:len(stops)]
        parts.append(mix((sums[stops] - sums[starts]) * down[starts]))
    return np.unique(np.concatenate(parts)) if parts else np.empty(0, np.uint64)
