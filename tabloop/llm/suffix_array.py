"""Suffix arrays by induced sorting, with every step over whole numpy arrays.

Suffixes are classed as smaller or larger than the one that follows. Only leftmost-smaller ones (smaller, behind a
larger one) are sorted by comparison; one scan upwards induces the order of all larger suffixes from them, and one scan
downwards that of all smaller ones. The scans take a bucket of equal first bytes at a time.
"""

from __future__ import annotations

import numpy as np

WORD = 8


def smaller_suffixes(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last counts as smaller."""
    change = np.flatnonzero(np.r_[text[1:] != text[:-1], True])
    rises = np.r_[text[change[:-1]] < text[change[:-1] + 1], True]
    return np.repeat(rises, np.diff(change, prepend=-1))


def sort_leftmost(text: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes `at` in the order of their first `depth` bytes at least: by a word, then recursively among ties."""
    words = np.lib.stride_tricks.sliding_window_view(np.r_[text, np.zeros(depth + 2 * WORD, np.uint8)], WORD)
    order, head = at, np.r_[True, np.zeros(len(at) - 1, bool)]
    for skip in range(0, depth, WORD):
        tied = np.flatnonzero(~head | ~np.r_[head[1:], True])
        if not len(tied):
            break
        keys = words[order[tied] + np.minimum(skip, len(text) - order[tied])].view(">u8").ravel().astype(np.uint64)
        group = np.cumsum(head)[tied]
        found = np.lexsort((keys, group))
        order = order.copy()
        order[tied] = order[tied][found]
        keys = keys[found]
        head[tied[1:]] |= keys[1:] != keys[:-1]
    return order


def induce(text: np.ndarray, wanted: np.ndarray, seeds: list[np.ndarray], buckets: range) -> list[np.ndarray]:
    """One scan: the suffixes `wanted`, by first byte, in the order in which the scan meets the suffixes behind them.

    In each bucket the scan first takes the suffixes that it has put there, then the `seeds`.
    """
    found: list[list[np.ndarray]] = [[] for _ in range(256)]

    def put(source: np.ndarray) -> None:
        before = source[source > 0] - 1
        before = before[wanted[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, bounds = before[order], np.flatnonzero(np.diff(first[order], prepend=-1, append=256).astype(bool))
        for start, end in zip(bounds, bounds[1:]):
            found[text[before[start]]].append(before[start:end])

    for bucket in buckets:
        done = 0
        while done < len(found[bucket]):
            wave = np.concatenate(found[bucket][done:])
            done = len(found[bucket])
            put(wave)
        put(seeds[bucket])
    return [np.concatenate(parts) if parts else np.zeros(0, np.int64) for parts in found]


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of `text` (bytes) in the order of their first `depth` bytes at least."""
    if not len(text):
        return np.zeros(0, np.int64)
    text = np.r_[text, np.uint8(0)]
    smaller = smaller_suffixes(text)
    leftmost = np.flatnonzero(smaller & np.r_[False, ~smaller[:-1]] | (np.arange(len(text)) == len(text) - 1))
    leftmost = sort_leftmost(text, leftmost, depth)
    first = text[leftmost]
    larger = induce(text, ~smaller, [leftmost[first == b] for b in range(256)], range(256))
    lesser = induce(text, smaller, [part[::-1] for part in larger], range(255, -1, -1))
    order = np.concatenate([part for b in range(256) for part in (larger[b], lesser[b][::-1])])
    return order[order < len(text) - 1]
