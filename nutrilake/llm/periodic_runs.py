"""Runs of words that repeat with a period, as in "buy now buy now buy now buy now".

All texts of a batch form one sequence of word numbers. Two of its places are compared by their
longest common extension: only suffixes at places in a difference cover are sorted, a few words are
compared until both places reach the cover, and a sparse table of range minima gives the rest. Runs
are found on a harmonic grid: one of period q meets a multiple of ``GRID`` q whose word returns q
words on, and the common extensions from there to both sides are its ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MODULUS = 13
COVER = np.array([0, 1, 3, 9])          # every residue of MODULUS is a difference of two of these
LEAST_EXPONENT = 4                      # periods that a run holds at least
GRID = LEAST_EXPONENT - 1
SLICE_WORDS = 500_000                   # words compared at once; a longer text is a slice of its own
FOUND = "n_words long, runs array<struct<start:long,length:long,period:long>>, kept string"


class CommonExtensions:
    """Lengths of the longest common prefixes of suffixes of ``codes`` (numbers from 0 on)."""

    def __init__(self, codes: np.ndarray):
        # numbers that occur once end every comparison at the end of the sequence
        self.codes = np.concatenate([codes, codes.max(initial=0) + 1 + np.arange(2 * MODULUS)])
        self.places = (np.arange(len(codes) // MODULUS + 1)[:, None] * MODULUS + COVER).ravel()
        self.meeting = np.zeros(MODULUS, dtype=np.int64)
        for a in COVER:
            self.meeting[(COVER - a) % MODULUS] = a
        self.slot = np.zeros(MODULUS, dtype=np.int64)
        self.slot[COVER] = np.arange(len(COVER))
        names = self.sorted_names()
        self.rank = names[-1]
        self.minima = self.range_minima(self.neighbours(names))

    def sorted_names(self) -> list[np.ndarray]:
        """For 1, 2, 4, ... blocks of MODULUS words: the rank of each sampled suffix by that many
        blocks, equal for equal ones. In the last list all ranks differ."""
        size = len(self.places)
        bits = int(self.codes.max()).bit_length()
        keys = []
        for first in range(0, MODULUS, max(1, 62 // bits)):
            key = np.zeros(size, dtype=np.int64)
            for i in range(first, min(first + max(1, 62 // bits), MODULUS)):
                key = (key << bits) | self.codes[self.places + i]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        new = np.append(True, np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0))
        names, step = [self.ranked(order, new, np.zeros(size, dtype=np.int64))], len(COVER)
        while len(tied := np.flatnonzero(np.bincount(names[-1], minlength=size)[names[-1]] > 1)):
            name = names[-1]
            after = np.where(tied + step < size, name[np.minimum(tied + step, size - 1)] + 1, 0)
            by_both = np.lexsort((after, name[tied]))
            order, after = tied[by_both], after[by_both]
            group = np.append(True, name[order][1:] != name[order][:-1])
            names.append(self.ranked(order, group | np.append(True, after[1:] != after[:-1]), name, group))
            step *= 2
        return names

    @staticmethod
    def ranked(order: np.ndarray, new: np.ndarray, name: np.ndarray, group: np.ndarray | None = None) -> np.ndarray:
        """``name`` with the suffixes in ``order`` ranked anew: each gets the place of the first equal one."""
        at = np.arange(len(order))
        inside = at if group is None else at - np.maximum.accumulate(np.where(group, at, 0))
        out = name.copy()
        out[order] = name[order] + inside[np.maximum.accumulate(np.where(new, at, 0))]
        return out

    def neighbours(self, names: list[np.ndarray]) -> np.ndarray:
        """Common words of each sampled suffix with the next one in order."""
        order = np.argsort(self.rank)
        a, b = order[:-1].copy(), order[1:].copy()
        blocks = np.zeros(len(a), dtype=np.int64)
        for level in range(len(names) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(a, b) < len(order))
            same = inside[names[level][a[inside]] == names[level][b[inside]]]
            blocks[same] += 1 << level
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        skipped = blocks * MODULUS
        return skipped + self.compared(self.places[order[:-1]] + skipped, self.places[order[1:]] + skipped,
                                       np.full(len(a), MODULUS))

    @staticmethod
    def range_minima(values: np.ndarray) -> list[np.ndarray]:
        """The least of 1, 2, 4, ... values from each place on."""
        levels = [values]
        while (width := 1 << len(levels)) <= len(values):
            half = levels[-1]
            levels.append(np.minimum(half[:len(values) - width + 1], half[width // 2:][:len(values) - width + 1]))
        return levels

    def compared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Common words from ``a`` and ``b`` on, up to ``most``, by looking at them."""
        common = np.zeros(len(a), dtype=np.int64)
        left, last = np.arange(len(a)), len(self.codes) - 1
        for i in range(MODULUS):
            left = left[most[left] > i]
            left = left[self.codes[np.minimum(a[left] + i, last)] == self.codes[np.minimum(b[left] + i, last)]]
            common[left] += 1
        return common

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common words from the places ``a`` and ``b`` on, which differ."""
        steps = (self.meeting[(b - a) % MODULUS] - a) % MODULUS
        common = self.compared(a, b, steps)
        met = np.flatnonzero(common == steps)
        ranks = [self.rank[(at // MODULUS) * len(COVER) + self.slot[at % MODULUS]]
                 for at in (a[met] + steps[met], b[met] + steps[met])]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1                       # the largest power of two that fits
        for n, least in enumerate(self.minima):
            of = np.flatnonzero(level == n)
            common[met[of]] += np.minimum(least[low[of]], least[high[of] - (1 << n)])
        return common


def runs_of(codes: np.ndarray, longest: int, least_words: int) -> np.ndarray:
    """Start, length and smallest period of all runs, in order, one a row. ``longest`` is the length of the
    longest text in ``codes``; words of different texts have different numbers."""
    met = []
    for period in range(1, longest // LEAST_EXPONENT + 1):
        step = GRID * period
        hits = np.flatnonzero(codes[:-period:step] == codes[period::step]) * step
        if len(hits):
            met.append((hits, np.full(len(hits), period)))
    if not met:
        return np.zeros((0, 3), dtype=np.int64)
    place, period = (np.concatenate(part) for part in zip(*met))
    ahead = CommonExtensions(codes).between(place, place + period)
    back = CommonExtensions(codes[::-1]).between(len(codes) - place - period, len(codes) - place)
    length = back + ahead + period
    # of the grid's places in a run the first one counts
    kept = (length >= np.maximum(least_words, LEAST_EXPONENT * period)) & (back < GRID * period)
    found = np.stack([(place - back)[kept], length[kept], period[kept]], axis=1)
    found = found[np.lexsort(found.T[::-1])]
    return found[np.append(True, np.any(found[1:, :2] != found[:-1, :2], axis=1))[:len(found)]]


def slices(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    """The texts in a row, a bounded number of words at a time."""
    held, words = [], 0
    for text in texts:
        if held and words + len(text) > SLICE_WORDS:
            yield held
            held, words = [], 0
        held.append(text)
        words += len(text)
    if held:
        yield held


def found_in(texts: list[list[bytes]], least_words: int) -> Iterator[tuple]:
    """Number of words, runs and remaining text of each text."""
    sizes = np.array([len(words) for words in texts])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    flat = np.empty(ends[-1], dtype=object)
    flat[:] = [word for words in texts for word in words]
    words, different = pd.factorize(flat)
    codes = pd.factorize(np.repeat(np.arange(len(texts)), sizes) * max(1, len(different)) + words)[0]
    runs = runs_of(codes, int(sizes.max()), least_words)
    edges = np.zeros(ends[-1] + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    keeps = np.cumsum(edges[:-1]) == 0
    first = np.searchsorted(runs[:, 0], np.append(starts, ends[-1]))
    for i, text in enumerate(texts):
        own = runs[first[i]:first[i + 1]]
        left = compress(text, keeps[starts[i]:ends[i]]) if len(own) else text
        listed = [{"start": int(s - starts[i]), "length": int(n), "period": int(p)} for s, n, p in own]
        yield len(text), listed, b" ".join(left).decode()


def periodic_runs(text: Column, least_words: int = 6) -> Column:
    """``n_words``, ``runs`` and ``kept`` of each text.

    Words are what ASCII white space separates. A run is a stretch of at least ``least_words`` words
    and four periods in which every word equals the one a ``period`` before it, as long as it can be; the
    period is its smallest. ``runs`` lists them by start, then period; ``start`` counts words from 0.
    ``kept`` holds the words, joined by one space, that lie in no run or in the first period of every
    run they lie in. A null or empty text has no words and no runs. Texts are taken whole, one task
    sees only its own rows, and other columns never leave Spark.
    """

    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [text.encode().split() if text else [] for text in batch]
            rows = [row for part in slices(texts) for row in found_in(part, least_words)]
            yield pd.DataFrame(rows, columns=["n_words", "runs", "kept"])

    return find(text)
