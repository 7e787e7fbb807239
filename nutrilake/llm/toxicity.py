"""Toxic passages as maximum-scoring segments.

Every word carries its log-odds of occurring in toxic rather than other text, under a Dirichlet
prior that follows the overall word frequencies: toxic words score, harmless ones cost by their own
odds, and words without clear odds cost a little. One linear scan finds all maximal segments of a text (Ruzzo and Tompa); extreme-value statistics say
how many segments of such a score a harmless text of that length would hold by chance, and the
evidence of the significant ones together becomes the text's probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrilake.llm.lineage import saved
from nutrilake.llm.samples import class_counts, per_class

WORD = re.compile(r"[^\W\d_]+")
PASSAGES = "n_words int, evidence double, passages array<struct<first_word:int,last_word:int,score:double>>"
GUMBEL_MEDIAN = -math.log(math.log(2))
#: A passage is significant if less than one in twenty harmless texts of its length holds its like.
SURPRISE = math.log(20)


@dataclass
class ToxicityModel:
    """``terms``: score of each word with clear odds, below zero for harmless ones; any other word
    costs ``gap``. A segment of score s in n words occurs ``n * exp(log_k - decay * s)`` times by chance."""

    terms: dict[str, float]
    gap: float
    decay: float = 1.0
    log_k: float = 0.0
    slope: float = 1.0
    intercept: float = -3.0

    def passages(self, text: str | None) -> tuple[int, float, list[tuple[int, int, float]]]:
        """Words of the text, the evidence of its significant passages, and those passages."""
        words = WORD.findall(text.lower()) if text else []
        odds, cost = self.terms.get, -self.gap
        found, evidence = [], 0.0
        for first, last, score in maximal_segments([odds(word, cost) for word in words]):
            surprise = self.decay * score - self.log_k - math.log(len(words))
            if surprise > SURPRISE:
                found.append((first, last, score))
                evidence += surprise
        return len(words), evidence, found


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first, last, score) of a sequence of scores."""
    stack: list[tuple[int, int, float, float, int]] = []   # first, last, sum before, sum after, nearest lower one
    totals = list(accumulate(scores, initial=0.0))
    for place, score in enumerate(scores):
        if score <= 0:
            continue
        low, total, first = totals[place], totals[place + 1], place
        lower = len(stack) - 1
        while True:
            while lower >= 0 and stack[lower][2] >= low:
                lower = stack[lower][4]
            if lower < 0 or stack[lower][3] >= total:
                break
            first, _, low, _, earlier = stack[lower]
            del stack[lower:]
            lower = earlier
        stack.append((first, place, low, total, lower))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def logistic_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a lightly regularised logistic regression on one variable."""
    scale = x.std() or 1.0
    a = np.column_stack([x / scale, np.ones(len(x))])
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        gradient = a.T @ (weight * (p - y)) + [1e-2 * w[0], 0]
        curve = (a * (weight * p * (1 - p))[:, None]).T @ a + np.diag([1e-2, 1e-6])
        step = np.linalg.solve(curve, gradient)
        w -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0] / scale), float(w[1])


def word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts each word occurs; a text that repeats a word says no more about it."""
    for batch in batches:
        for label, texts in batch.groupby("label")["text"]:
            counts = Counter(word for text in texts for word in set(WORD.findall(text.lower())))
            yield pd.DataFrame({"word": counts.keys(), "toxic": [n * int(label) for n in counts.values()],
                                "n": counts.values()})


def fit_toxicity(labelled: DataFrame, population: dict[int, int] | None = None, *, per_label: int = 6000,
                 prior: float = 0.05, gap: float = 0.1, id_column: str = "doc_id", text_column: str = "text",
                 label_column: str = "toxic") -> ToxicityModel:
    """Learn from about ``per_label`` texts of each label, 1 toxic and 0 not: two thirds of them
    give the words odds, the others the calibration. ``prior`` is the weight of the Dirichlet prior
    relative to the words counted. Rows with a null text or label have no say; without toxic texts,
    every score stays near 0. If ``labelled`` is such a sample already, ``population`` holds the
    number of rows of each label that it stands for."""
    rows = (labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                            F.col(label_column).cast("int").alias("label"))
            .where("label IN (0, 1) AND text IS NOT NULL"))
    share = population or class_counts(rows, "label")
    sample = rows if population else saved(per_class(rows, "label", "id", per_label, share))
    sample = sample.withColumn("part", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(3)))
    counts = (sample.where("part < 2").select("label", "text")
              .mapInPandas(word_counts, "word string, toxic long, n long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")))
    sums = counts.agg(F.sum("toxic"), F.sum("n")).first()
    if not sums[0] or sums[0] == sums[1]:
        return ToxicityModel({}, gap)
    toxic_words, other_words = float(sums[0]), float(sums[1] - sums[0])
    in_toxic, in_other = (F.col(c) + prior * F.col("n") for c in ("toxic", "other"))
    odds = (F.log(in_toxic / (toxic_words + prior * sums[1] - in_toxic))
            - F.log(in_other / (other_words + prior * sums[1] - in_other)))
    clear = F.greatest(F.abs("odds") - F.sqrt(1 / in_toxic + 1 / in_other), F.lit(0.0))      # one deviation less
    terms = (counts.withColumn("other", F.col("n") - F.col("toxic")).withColumn("odds", odds)
             .withColumn("score", F.signum("odds") * clear).where((F.col("score") > 0) | (F.col("score") < -gap)).toPandas())
    model = ToxicityModel(dict(zip(terms["word"], terms["score"])), gap)
    model.decay = chance_decay(terms["score"].to_numpy(), terms["other"].to_numpy() / other_words, gap)

    model.log_k = -1e9                                     # for now, every segment counts
    best = F.array_max(F.transform("passages", lambda p: p["score"]))
    harmless = find_passages(sample.where("part = 2 AND label = 0"), model, id_column="id").where("n_words > 0")
    middle = harmless.agg(F.median(model.decay * best - F.log("n_words"))).first()[0]
    model.log_k = (middle or 0.0) - GUMBEL_MEDIAN
    held = (sample.where("part = 2").select("id", "text", "label"))
    seen = find_passages(held, model, id_column="id", keep=("label",)).select("label", "evidence").toPandas()
    if seen["label"].nunique() == 2:
        drawn = seen["label"].value_counts()
        weight = seen["label"].map(lambda label: share[label] / sum(share.values()) / drawn[label] * len(seen))
        x = np.log1p(seen["evidence"].to_numpy())
        model.slope, model.intercept = logistic_fit(x, seen["label"].to_numpy(float), weight.to_numpy(float))
    return model


def chance_decay(scores: np.ndarray, shares: np.ndarray, gap: float) -> float:
    """The positive solution x of E[exp(x * score)] = 1 over the words of harmless text."""
    low, high = 0.0, 20.0
    rest = 1 - shares.sum()
    for _ in range(60):
        x = (low + high) / 2
        if (shares * np.exp(np.minimum(x * scores, 500))).sum() + rest * np.exp(-x * gap) > 1:
            high = x
        else:
            low = x
    return max(low, 0.05)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """``n_words``, the significant toxic ``passages`` (first and last word from 0, and score) and their
    joint ``evidence`` in each text. Null and empty texts have none."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf(PASSAGES)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for texts in batches:
            yield pd.DataFrame([model.passages(text) for text in texts], columns=["n_words", "evidence", "passages"])

    return scan(text)


def chance(evidence: Column, model: ToxicityModel) -> Column:
    """The probability that a text with such evidence is toxic."""
    return 1 / (1 + F.exp(-(model.slope * F.log1p(evidence) + model.intercept)))


def find_passages(docs: DataFrame, model: ToxicityModel, *, id_column: str = "doc_id",
                  text_column: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Per row: the id, the columns in ``keep`` and what ``toxicity`` finds. Every row is kept, repeats included."""
    return (docs.select(id_column, *keep, toxicity(F.col(text_column), model).alias("found"))
            .select(id_column, *keep, "found.*"))


def score_toxicity(docs: DataFrame, model: ToxicityModel, *, id_column: str = "doc_id", text_column: str = "text",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """``find_passages`` with ``score``, the probability that the text is toxic, and ``predicted``,
    which is 1 from a half on."""
    return (find_passages(docs, model, id_column=id_column, text_column=text_column, keep=keep)
            .withColumn("score", chance(F.col("evidence"), model))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(docs: DataFrame, model: ToxicityModel, *, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is more likely harmless than toxic, with all their columns."""
    return docs.where(chance(toxicity(F.col(text_column), model)["evidence"], model) < 0.5)
