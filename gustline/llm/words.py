"""Words of whole Arrow batches as numpy arrays: found, hashed and counted without a Python object per word.

A word is a maximal run of bytes other than space and the ASCII controls tab to carriage return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
SLICE = 1 << 18


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the offset at which each begins (plus the end). Null reads as empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the number of words before each text (plus the total)."""
    solid = ~SPACE[data]
    head, tail = solid.copy(), solid.copy()
    head[1:] &= ~solid[:-1]
    tail[:-1] &= ~solid[1:]
    edges = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    head[edges] |= solid[edges]
    tail[edges - 1] |= solid[edges - 1]
    starts = np.flatnonzero(head)
    return starts, np.flatnonzero(tail) + 1, np.searchsorted(starts, offsets)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHasher:
    """64-bit hashes of words: a polynomial of random letter codes, from running sums over a slice of the bytes."""

    def __init__(self, seed: int):
        rng = np.random.default_rng(seed)
        self.letters = rng.integers(1, 1 << 63, 256, dtype=np.uint64)
        self.base = int(rng.integers(1 << 40, 1 << 62)) * 8 + 5
        self.inverse = pow(self.base, -1, 1 << 64)
        self.powers = self.undo = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            def series(base):
                steps = np.full(n, base % (1 << 64), np.uint64)
                steps[0] = 1
                return np.cumprod(steps, dtype=np.uint64)

            self.powers, self.undo = series(self.base), series(self.inverse)

    def __call__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        out, low = np.empty(len(starts), np.uint64), 0
        while low < len(starts):
            high = max(low + 1, int(np.searchsorted(ends, starts[low] + SLICE, "right")))
            a, b = int(starts[low]), int(ends[high - 1])
            self._grow(b - a + 1)
            sums = np.zeros(b - a + 1, np.uint64)
            np.cumsum(self.letters[data[a:b]] * self.powers[: b - a], out=sums[1:])
            first, last = starts[low:high] - a, ends[low:high] - a
            out[low:high] = (sums[last] - sums[first]) * self.undo[first]
            low = high
        return scramble(out)


def row_groups(offsets: np.ndarray, most: int = 1 << 22):
    """Cut texts into runs (low, high) of about `most` bytes; a longer text stands alone."""
    low, n = 0, len(offsets) - 1
    while low < n:
        high = min(n, max(low + 1, int(np.searchsorted(offsets, offsets[low] + most, "right")) - 1))
        yield low, high
        low = high
