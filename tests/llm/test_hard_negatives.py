"""Hard negatives against all scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from nutrilake.llm import hard_negatives as module
from nutrilake.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label string, score int"


def plain_negatives(rows: list[tuple], positives: int = 5, negatives: int = 10) -> list[tuple]:
    rows = sorted({r[0]: r for r in rows}.values())
    vectors = np.floor(np.array([r[1] for r in rows], dtype=np.float64) * 256).astype(np.int64)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    found = []
    for anchor in np.flatnonzero(ids % 4 == 0):
        score = vectors @ vectors[anchor]
        order = [i for i in np.lexsort((ids, -score)) if i != anchor]
        for near in [i for i in order if labels[i] == labels[anchor]][:positives]:
            hard = [i for i in order if labels[i] != labels[anchor] and 30 * score[near] <= 100 * score[i] <= 90 * score[near]]
            found += [(ids[anchor], ids[near], rank, ids[i], score[near], score[i])
                      for rank, i in enumerate(hard[:negatives], 1)]
    return sorted(tuple(map(int, row)) for row in found)


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_negatives_equal_all_scores(spark, monkeypatch, spread):
    monkeypatch.setattr(module, "BLOCK_ROWS", 150)
    monkeypatch.setattr(module, "BLOCK_ANCHORS", 60)
    monkeypatch.setattr(module, "FIRST_STEP", 8)
    draw = np.random.default_rng(5)
    groups = draw.normal(size=(6, 8))
    rows = [(i, (groups[i % 6] * draw.choice([0.5, 1, 3]) + spread * draw.normal(size=8)).tolist(), "ab"[int(draw.random() < 0.7)], i)
            for i in range(400)]
    rows += [(i + 400, *rows[i][1:]) for i in range(0, 40)]                       # equal vectors: ties
    rows += rows[:20]                                                             # repeated rows
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0)
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows)


def test_rows_that_take_no_part(spark):
    rows = [(0, [1.0, 0.0], "a", 1), (1, [1.0, 0.1], "a", 1), (2, [0.8, 0.1], "b", 1), (3, [0.7, None], "b", 1),
            (5, [0.7, float("nan")], "b", 1), (6, None, "b", 1), (7, [0.7, 0.0], None, 1), (None, [0.7, 0.0], "b", 1),
            (9, [float("inf"), 0.0], "b", 1), (10, [0.0, 0.0], "b", 1), (12, [0.0, 0.0], "c", 1)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0)
    assert [tuple(r) for r in found.collect()] == [(0, 1, 1, 2, 65536, 52224)]


@pytest.mark.parametrize("rows", [[], [(1, [1.0], "a", 1)], [(4, [1.0], "a", 1)]])
def test_too_few_rows(spark, rows):
    assert mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 4 == 0).collect() == []
