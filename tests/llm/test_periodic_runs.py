"""Periodic runs against a plain search for every period."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from nutrilake.llm import periodic_runs as module
from nutrilake.llm.periodic_runs import CommonExtensions, found_in, periodic_runs, slices


def plain_runs(words: list, least: int = 6) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up_words(draw: random.Random) -> list[bytes]:
    """Words made up for the test, often with a periodic end."""
    size, different = draw.choice([0, 1, 5, 30, 100]), draw.choice([1, 2, 3, 20])
    words = [b"%d" % draw.randint(0, different) for _ in range(size)]
    if size and draw.random() < 0.5:
        start, period = draw.randrange(size), draw.randint(1, 8)
        words[start:] = [words[start + (i - start) % period] for i in range(start, size)]
    return words


def test_runs_equal_a_plain_search(monkeypatch):
    draw = random.Random(7)
    for _ in range(400):
        monkeypatch.setattr(module, "SLICE_WORDS", draw.choice([5, 50, 500]))
        texts = [made_up_words(draw) for _ in range(draw.randint(1, 6))]
        rows = [row for part in slices(texts) for row in found_in(part, 6)]
        for words, (count, runs, kept) in zip(texts, rows, strict=True):
            expected = plain_runs(words)
            dropped = {i for s, n, p in expected for i in range(s + p, s + n)}
            assert count == len(words)
            assert [(r["start"], r["length"], r["period"]) for r in runs] == expected
            assert kept.encode().split() == [word for i, word in enumerate(words) if i not in dropped]


def test_common_extensions_equal_a_plain_comparison():
    import numpy as np

    draw = np.random.default_rng(3)
    for different in (1, 2, 50):
        codes = draw.integers(0, different, 300)
        a, b = draw.integers(0, 300, (2, 500))
        a, b = a[a != b], b[a != b]
        extensions = CommonExtensions(codes).between(a, b)
        for x, y, found in zip(a, b, extensions):
            end = 0
            while max(x, y) + end < 300 and codes[x + end] == codes[y + end]:
                end += 1
            assert found == end


def test_odd_texts_and_columns(spark):
    long_text = "go " * 1_000_000
    rows = [(1, None, 0), (2, "", 0), (3, " \n", 0), (4, "no no no no no no stop", 0), (4, "no no no no no no stop", 0),
            (5, long_text, 0), (6, "a\u00a0b " * 6, 0)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs int")
    found = {r.doc_id: r for r in docs.select("doc_id", "runs", periodic_runs(F.col("text")).alias("found")).collect()}
    assert [found[i].found.asDict(True) for i in (1, 2, 3)] == [{"n_words": 0, "runs": [], "kept": ""}] * 3
    assert found[4].found.asDict(True) == {"n_words": 7, "runs": [{"start": 0, "length": 6, "period": 1}], "kept": "no stop"}
    assert found[5].found.asDict(True) == {"n_words": 1_000_000, "runs": [{"start": 0, "length": 1_000_000, "period": 1}],
                                           "kept": "go"}
    assert found[6].found.kept == "a\u00a0b"                # only ASCII white space separates words


@pytest.mark.parametrize("rows", [[], [(None,)]])
def test_tables_without_words(spark, rows):
    found = spark.createDataFrame(rows, "text string").select(periodic_runs(F.col("text")).alias("found"))
    assert [r.found.n_words for r in found.collect()] == [0] * len(rows)
