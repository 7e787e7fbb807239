"""SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """A bit is 1 if it is set in over half the hashes of the text's shingles, repeats included."""
    words = text.encode().lower().split() if text else []    # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last)], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(bits * 2 > len(hashes), bitorder="little").view("<u8")[0])


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """The 64-bit fingerprint of each text as a long (the same bits, signed). Texts of fewer words
    than a shingle have one shingle of all their words; null and wordless texts have 0."""

    @F.pandas_udf("long")
    def fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(text, shingle_words) for text in texts], dtype=np.uint64)
                            .view(np.int64))

    return fingerprints(text)
