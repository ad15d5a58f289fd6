"""64-bit hashes of many byte strings inside one array, in a few passes over it."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
SLICE = 1 << 16  # work goes on in parts that stay in the processor's cache


def powers(base: int, size: int) -> np.ndarray:
    """The first `size` powers of `base` modulo 2 ** 64."""
    steps = np.full(size, base & (1 << 64) - 1, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps, out=steps)


FORWARD, BACK = powers(BASE, SLICE), powers(INVERSE, SLICE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64. Works in `values`, which is a temporary of the caller."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


class Hashes:
    """Hashes of the strings data[start:end]; equal strings have equal hashes wherever they stand.

    `data` holds bytes, or 64-bit hashes of words for hashes of word sequences.
    """

    def __init__(self, data: np.ndarray):
        slices = len(data) // SLICE + 1
        forward, self.back = powers(pow(BASE, SLICE, 1 << 64), slices), powers(pow(INVERSE, SLICE, 1 << 64), slices)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        for number, begin in enumerate(range(0, len(data), SLICE)):
            end = min(len(data), begin + SLICE)
            part = data[begin:end] if data.dtype == np.uint64 else BYTE_VALUES[data[begin:end]]
            part = part * FORWARD[:end - begin] * forward[number]
            part[:1] += self.sums[begin:begin + 1]
            np.cumsum(part, out=self.sums[begin + 1:end + 1])

    def moved(self, sums: np.ndarray, start: np.ndarray) -> np.ndarray:
        """`sums` as they would be if each string began at 0 instead of `start`."""
        return sums * BACK[start & SLICE - 1] * self.back[start >> 16]

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(self.moved(self.sums[end] - self.sums[start], start))

    def grams(self, size: int, begin: int, end: int) -> np.ndarray:
        """Of all strings of `size` items inside data[begin:end]."""
        return mix(self.moved(self.sums[begin + size:end + 1] - self.sums[begin:end + 1 - size], np.arange(begin, end + 1 - size)))
