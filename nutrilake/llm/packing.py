"""Packing of tokenized documents into training sequences of fixed length.

A sequence takes documents until it is full. Each document goes where the sum of the squared
counts of open sequences per remaining gap becomes smallest (sum-of-squares packing), which keeps
gaps of every size at hand. Documents are placed longest first, and a new sequence is opened only
where nothing fits.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY, FULL_TOKENIZER = "byte_bpe_50k.tiktoken", "byte_bpe_50k.json"
END_OF_TEXT = "<|endoftext|>"
#: White space that the fast encoder's pattern cannot split; such texts take the slower one.
LONG_SPACE = re.compile(r"\s{10000}")
#: Tokens that one task holds before it places them; gaps stay open from one such batch to the next.
HELD_TOKENS = 2_000_000
PLACED = "piece int, start long, length long, ids binary, sequence_id long, offset long"


@lru_cache(maxsize=1)
def encoder(folder: str):
    """The byte-level BPE encoder, one per worker process."""
    import tiktoken

    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={END_OF_TEXT: len(ranks)})


@lru_cache(maxsize=1)
def full_tokenizer(folder: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, FULL_TOKENIZER))


def token_ids(text: str, folder: str) -> list[int]:
    """The ids of a text; the end token's name in it is that token."""
    if LONG_SPACE.search(text):
        return full_tokenizer(folder).encode(text, add_special_tokens=False).ids
    return encoder(folder).encode(text, allowed_special="all")


class Sequences:
    """Open sequences by remaining gap."""

    def __init__(self, size: int, first_id: int):
        self.size, self.next_id = size, first_id
        self.open: dict[int, list[int]] = defaultdict(list)
        self.counts = np.zeros(size + 1, dtype=np.int64)       # open sequences by gap; full ones don't count

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``length`` tokens."""
        gaps = np.flatnonzero(self.counts[length:]) + length
        if len(gaps):
            # change of the sum of squares, halved: one sequence moves from its gap to gap - length
            change = np.where(gaps > length, self.counts[gaps - length] + 1, 0.5) - self.counts[gaps]
            gap = int(gaps[change.argmin()])
            sequence = self.open[gap].pop()
            self.counts[gap] -= 1
        else:
            gap, sequence = self.size, self.next_id
            self.next_id += 1
        if gap > length:
            self.open[gap - length].append(sequence)
            self.counts[gap - length] += 1
        return sequence, self.size - gap


def pieces(length: int, size: int) -> list[tuple[int, int, int]]:
    """Number, start and length of a document's pieces: all are full but the first one."""
    ends = range((length - 1) % size + 1, length + 1, size)
    return [(n, max(0, end - size), min(end, size)) for n, end in enumerate(ends)]


def pack_sequences(docs: DataFrame, tokenizer_dir: str, size: int = 1024, *, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Place all documents in sequences of at most ``size`` tokens.

    A document is its text's ids under the byte-level vocabulary in ``tokenizer_dir`` (a folder
    that every machine holds) and an end token, id 2; a null text has only that. Longer documents are
    cut into full pieces after a first one that may be shorter. One row per piece: the id,
    ``piece`` (from 0), ``start`` (the document's tokens before it), ``length``, ``ids``
    (little-endian 32-bit numbers), ``sequence_id`` and ``offset`` in it; the pieces of a sequence
    fill it from 0 on without gaps. Repeated rows are each placed.

    Every input partition fills sequences of its own, so nothing is shuffled, and a lost task
    repeats its own work only. That leaves a few unfilled sequences per partition.
    """
    key = docs.select(F.col(id_column).alias("id")).schema["id"].dataType.simpleString()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences = Sequences(size, TaskContext.get().partitionId() << 32)

        def placed(held: list[tuple]) -> pd.DataFrame:
            cut = [(doc, n, start, length, ids[start:start + length])
                   for doc, ids in held for n, start, length in pieces(len(ids), size)]
            cut.sort(key=lambda row: -row[3])
            return pd.DataFrame([(doc, n, start, length, ids.tobytes(), *sequences.place(length))
                                 for doc, n, start, length, ids in cut],
                                columns=["id", *(field.split()[0] for field in PLACED.split(", "))])

        held, tokens = [], 0
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                ids = np.array([*token_ids(text or "", tokenizer_dir), 2], dtype="<u4")
                held.append((doc, ids))
                tokens += len(ids)
                if tokens >= HELD_TOKENS:
                    yield placed(held)
                    held, tokens = [], 0
        if held:
            yield placed(held)

    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .mapInPandas(place, f"id {key}, {PLACED}").withColumnRenamed("id", id_column))
