"""Token counts of texts under a byte-pair vocabulary, without producing token ids.

The count of a text is its initial symbols minus the merges that apply. Merges are found with a
heap of adjacent pairs, lowest rank first, over a linked list of the symbols that remain.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
#: Ways to cut a text where no merge can happen, finest first: at the borders of Latin words, at
#: the start of a run of spaces, not at all.
CUTS = (rf" *[{LATIN}]+| *[^ {LATIN}]+| +", r" *[^ ]+| +", r"(?s:.+)")
#: Segments whose counts a worker remembers; beyond it the memory starts anew.
REMEMBERED = 400_000


def merge_count(text: str, ranks: dict[str, int]) -> int:
    """Merges that apply to ``text``: the lowest-ranked adjacent pair first, the leftmost of equals."""
    size = len(text)
    stop = list(range(1, size + 1))        # where the symbol that starts here ends; 0: merged away
    before = list(range(-1, size))         # start of the symbol to the left
    pairs = [(ranks[pair], i, i + 1, i + 2)
             for i in range(size - 1) if (pair := text[i:i + 2]) in ranks]
    heapify(pairs)
    merges = 0
    while pairs:
        _, start, middle, end = heappop(pairs)
        if stop[start] != middle or stop[middle] != end:
            continue                       # one of the two has been merged since
        merges += 1
        stop[start], stop[middle] = end, 0
        before[end] = start
        if end < size and (rank := ranks.get(text[start:stop[end]])) is not None:
            heappush(pairs, (rank, start, end, stop[end]))
        if start and (rank := ranks.get(text[(left := before[start]):end])) is not None:
            heappush(pairs, (rank, left, start, end))
    return merges


class SegmentCounts(dict):
    """Token counts by segment, each worked out when first asked for."""

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = [i for i in range(model.get_piece_size())
               if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        by_score = sorted(ids, key=lambda i: (-model.get_score(i), i))
        self.ranks = {model.id_to_piece(i).replace("▁", " "): n for n, i in enumerate(by_score)}
        self.normalize = model.normalize
        self.segments = next(cut for cut in map(re.compile, CUTS)
                             if all(len(cut.findall(piece)) == 1 for piece in self.ranks))

    def __missing__(self, segment: str) -> int:
        known = self.ranks
        symbols = sum(1 if c in known else len(c.encode()) for c in segment)
        if len(self) >= REMEMBERED:
            self.clear()
        self[segment] = count = symbols - merge_count(segment, known)
        return count

    def count(self, text: str) -> int:
        text = self.normalize(text).replace("▁", " ")
        return sum(map(self.__getitem__, self.segments.findall(text)))


@lru_cache(maxsize=2)
def segment_counts(model_file: str) -> SegmentCounts:
    """One per worker process, kept from task to task."""
    return SegmentCounts(model_file)


def token_count(text: Column, model_file: str) -> Column:
    """Tokens of each text as the SentencePiece BPE model in ``model_file`` gives them, without
    begin or end tokens. Characters outside the vocabulary count as their UTF-8 bytes. Null and
    empty texts have 0. Every machine must hold ``model_file``."""

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = segment_counts(model_file)
        for texts in batches:
            yield pd.Series([counts.count(text) if text else 0 for text in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, *, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Per row: the id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``. Repeated rows are
    each counted; other columns of ``docs`` are ignored."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    return (docs.select(F.col(id_column), F.octet_length(text).cast("long").alias("n_bytes"),
                        token_count(text, model_file).alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))
