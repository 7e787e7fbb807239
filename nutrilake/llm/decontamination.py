"""Benchmark items inside documents, by shared pieces, q-gram counts and banded alignment.

An item is cut into at least two pieces more than the edits allowed, so a place that differs from it
by no more edits holds two or more of them unchanged, on neighbouring diagonals. Shared pieces are
counted in overlapping bands of diagonals. By the q-gram lemma, such a place also shares at least
``m - q + 1 - k * q`` runs of q characters with an item of m characters and k edits. Only bands
that reach both numbers are aligned.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrilake.llm.word_windows import run_hashes

Q = 5
#: Unchanged pieces that a match holds at least, and the characters of the longest pieces.
PIECES, LONGEST = 2, 8
#: Characters of the shortest items looked for inside texts; a shorter one must be the whole text.
SHORTEST = 10
#: Shared pieces listed at a time.
LISTED = 1_000_000
TABLE_BITS = 22
#: Characters of benchmark text held by every task at a time; a larger benchmark takes more passes.
PART_CHARACTERS = 5_000_000


def plain(text: str) -> str:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split())


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


@dataclass
class ItemIndex:
    """The pieces of the items by their length and hash, with the items and places that hold them."""

    ids: list
    texts: list[np.ndarray]
    edit_rate: float

    def __post_init__(self):
        sizes = np.array([len(text) for text in self.texts])
        self.edits = (sizes * self.edit_rate).astype(np.int64)
        self.needed = sizes - Q + 1 - self.edits * Q
        self.runs = [np.sort(run_hashes(text.astype(np.uint64), Q)) for text in self.texts]
        lengths = np.clip(sizes // (self.edits + PIECES), 1, LONGEST)
        self.unchanged = sizes // lengths - self.edits
        self.by_length = [PieceIndex(int(length), np.flatnonzero(lengths == length), self.texts)
                          for length in np.unique(lengths)]

    def matches(self, text: str) -> list[tuple[int, int]]:
        """Number and fewest edits of each item that occurs in ``text``."""
        text = characters(plain(text))
        letters = text.astype(np.uint64)
        low = -int(max(map(len, self.texts))) - 1     # an item may begin before the text does
        span = len(text) - 2 * low
        keys, shared = self.bands(letters, low, span)
        item, band = np.divmod(keys, span)
        enough = shared >= self.unchanged[item]
        item, band = item[enough], band[enough]
        runs = run_hashes(letters, Q) if len(item) else None
        best: dict[int, int] = {}
        for n, b in zip(item.tolist(), (band + low).tolist()):
            if best.get(n) != 0:
                edits = int(self.edits[n])
                first = (b - 1) * (edits + 1) - edits   # the band's lowest diagonal
                width = 2 * (edits + 1)
                near = runs[max(0, first - edits):max(0, first + width + edits + len(self.texts[n]))]
                if shared_runs(self.runs[n], near) < self.needed[n]:
                    continue
                found = banded_distance(self.texts[n], text, first, width, edits)
                if found <= edits:
                    best[n] = min(found, best.get(n, found))
        return sorted(best.items())

    def bands(self, letters: np.ndarray, low: int, span: int) -> tuple[np.ndarray, np.ndarray]:
        """How many pieces each item shares with the text in each of the overlapping bands of diagonals
        that hold any; a key is ``item * span + band - low``. Pieces are counted a bounded number at a time."""
        keys, counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for pieces in self.by_length:
            for item, at in pieces.shared(letters):
                band = (at + self.edits[item]) // (self.edits[item] + 1)          # a match stays within so many diagonals
                new, n = np.unique(item * span + band - low, return_counts=True)
                keys, place = np.unique(np.concatenate([keys, new, new + 1]), return_inverse=True)
                counts = np.bincount(place, weights=np.concatenate([counts, n, n])).astype(np.int64)
        return keys, counts


class PieceIndex:
    """Neighbouring pieces of ``length`` characters of the ``items`` among ``texts``."""

    def __init__(self, length: int, items: np.ndarray, texts: list[np.ndarray]):
        self.length = length
        grams = [run_hashes(texts[n].astype(np.uint64), length)[::length] for n in items]
        item = np.repeat(items, [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) * length for g in grams])
        found = np.concatenate(grams)
        self.grams, self.counts = np.unique(found, return_counts=True)
        order = np.argsort(found, kind="stable")
        self.item, self.place = item[order], place[order]
        self.starts = np.cumsum(self.counts) - self.counts
        self.table = np.zeros(1 << TABLE_BITS, dtype=bool)
        self.table[self.grams >> np.uint64(64 - TABLE_BITS)] = True

    def shared(self, letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Item and diagonal of every piece that occurs in the text, part by part."""
        grams = run_hashes(letters, self.length)
        at = np.flatnonzero(self.table[grams >> np.uint64(64 - TABLE_BITS)])
        gram = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        same = self.grams[gram] == grams[at]
        at, gram = at[same], gram[same]
        part = np.cumsum(self.counts[gram]) // LISTED
        edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
        for first, last in zip(edges[:-1], edges[1:]):
            of, counts = gram[first:last], self.counts[gram[first:last]]
            posting = np.repeat(self.starts[of] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            yield self.item[posting], np.repeat(at[first:last], counts) - self.place[posting]


def shared_runs(runs: np.ndarray, near: np.ndarray) -> int:
    """How many of the sorted ``runs`` occur in ``near``."""
    near = np.sort(near)
    at = np.searchsorted(near, runs)
    return int((near[np.minimum(at, len(near) - 1)] == runs).sum()) if len(near) else 0


def banded_distance(item: np.ndarray, text: np.ndarray, first: int, width: int, limit: int) -> int:
    """Fewest edits between ``item`` and any part of ``text``, over alignments whose diagonals lie
    in the ``width`` from ``first`` on; ``limit + 1`` stands for any more than ``limit``."""
    low = first - limit                              # room for a path that starts at the band's edge
    across = np.arange(width + 2 * limit)
    padded = np.full(len(item) + len(across), -1, dtype=np.int64)
    begin, end = max(0, low), min(len(text), low + len(padded))
    padded[begin - low:end - low] = text[begin:end]
    inside = (across + low >= 0) & (across + low <= len(text))
    cost = np.where(inside, 0, limit + 1)            # cost[c]: item so far against text up to row + low + c
    for row, character in enumerate(item.tolist()):
        straight = cost + (padded[row:row + len(across)] != character)
        skipped = np.append(cost[1:], limit + 1) + 1           # the item's character has no partner
        cost = np.minimum(straight, skipped)
        cost = np.minimum.accumulate(cost - across) + across   # characters of the text without partner
        if cost.min() > limit:
            return limit + 1
    ends = across + low + len(item)
    return int(cost[(ends >= 0) & (ends <= len(text))].min(initial=limit + 1))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, *, edit_rate: float = 0.1,
                         id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                         item_text_column: str = "text") -> DataFrame:
    """One row per document and benchmark item that occurs in it: the two ids and ``edits``.

    An item occurs where a part of the text differs from it by at most ``edit_rate`` edits per
    character, case and white space aside. Whole texts and whole items are compared. Null texts hold
    nothing; items of fewer than ten characters are too short to tell inside a text and are found only
    where they are all of it. Repeated rows of ``docs`` give repeated rows.
    """
    spark = docs.sparkSession
    key, item_key = docs.schema[id_column].dataType.simpleString(), benchmark.schema[item_column].dataType.simpleString()
    items = (benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
             .where("trim(text) != ''"))
    parts = int((items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARACTERS) + 1
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text IS NOT NULL")
    found = spark.createDataFrame([], f"{id_column} {key}, {item_column} {item_key}, edits int")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).collect()
        held = [(row["item"], plain(row["text"])) for row in rows]
        short = defaultdict(list)
        for item, text in held:
            if len(text) < SHORTEST:
                short[text].append(item)
        long = [(item, characters(text)) for item, text in held if len(text) >= SHORTEST]
        index = ItemIndex(*map(list, zip(*long)), edit_rate) if long else None
        if held:
            found = found.union(search(texts, index, dict(short), found.schema))
    return found


def search(texts: DataFrame, index: ItemIndex | None, short: dict[str, list], schema) -> DataFrame:
    """Texts that hold items of the ``index`` or are one of the ``short`` ones."""
    shared = texts.sparkSession.sparkContext.broadcast((index, short))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index, short = shared.value
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                if index:
                    rows += [(doc, index.ids[n], edits) for n, edits in index.matches(text)]
                if short and len(text) < 10 * SHORTEST:
                    rows += [(doc, item, 0) for item in short.get(plain(text), ())]
            yield pd.DataFrame(rows, columns=schema.names)

    return texts.mapInPandas(find, schema)
