"""Hashes of runs of consecutive words, and winnowed anchors among them."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest

MIX = np.uint64(0x9E3779B97F4A7C15)      # 2^64 divided by the golden ratio, odd


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash per word; words are what ASCII white space separates."""
    words = text.encode().split() if text else []
    return np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection that spreads every bit over the whole number."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * MIX
    return values ^ (values >> np.uint64(32))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for every run of ``size`` words, by doubling: a run's hash joins those of its
    two overlapping halves."""
    hashes, length = words, 1
    while length < size and len(hashes):
        step = min(length, size - length)
        hashes = mixed(hashes[:-step] * np.uint64(3) + mixed(hashes[step:] + np.uint64(length)))
        length += step
    return hashes if length == size else hashes[:0]


def anchors(words: np.ndarray, window: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and place of the anchor of every window: the smallest hash of ``size`` words in it, the
    first of equals. Equal windows have equal anchors at equal places in them."""
    if len(words) < window:
        return words[:0], np.zeros(0, dtype=np.int64)
    grams = run_hashes(words, size)
    place = sliding_window_view(grams, window - size + 1).argmin(1) + np.arange(len(words) - window + 1)
    return grams[place], place
