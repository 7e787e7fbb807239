"""Text quality from compressed sizes.

One zstandard dictionary is built from good texts and one from bad texts. A text that shares its
phrasing with the bad ones compresses better with their dictionary. The difference of the two
sizes, relative to the text's own, becomes a probability by a rising curve fitted on labelled texts
that neither dictionary has seen. Texts are compressed in blocks, each on its own, so that
the dictionaries weigh as much at the end of a long text as at its start.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrilake.llm.samples import class_counts, per_class

LEVEL = 3
BLOCK_BYTES = 2048


def rising_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[list[float], list[float]]:
    """Isotonic regression: neighbours whose means fall are pooled; the curve joins the pools. It keeps
    a hundredth away from 0 and 1."""
    y = 0.01 + 0.98 * y
    pools: list[list[float]] = []          # weight, weighted sums of x and y
    for at in np.argsort(x, kind="stable"):
        pools.append([weight[at], weight[at] * x[at], weight[at] * y[at]])
        while len(pools) > 1 and pools[-2][2] * pools[-1][0] >= pools[-1][2] * pools[-2][0]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return [p[1] / p[0] for p in pools], [p[2] / p[0] for p in pools]


@dataclass
class QualityModel:
    good: bytes
    bad: bytes
    differences: list[float]
    chances: list[float]

    def __post_init__(self):
        self.ready = None

    def __getstate__(self):
        return {**self.__dict__, "ready": None}

    def difference(self, text: str) -> float:
        """Bytes saved by the good dictionary rather than the bad one, for each byte of text."""
        if self.ready is None:
            self.ready = [zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False,
                                                   write_dict_id=False)
                          for data in map(dictionary, (self.good, self.bad))]
        data = text.encode()
        blocks = [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        good, bad = (sum(len(c.compress(block)) for block in blocks) for c in self.ready)
        return (bad - good) / max(1, len(data))

    def score(self, text: str | None) -> float:
        return float(np.interp(self.difference(text or ""), self.differences, self.chances))


def dictionary(data: bytes) -> zstandard.ZstdCompressionDict:
    made = zstandard.ZstdCompressionDict(data)
    made.precompute_compress(level=LEVEL)
    return made


def build_dictionary(texts: list[str], size: int) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train on."""
    samples = [t.encode() for t in texts if t]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[:size] or b"-"


def fit_quality(labelled: DataFrame, population: dict[int, int] | None = None, *, per_label: int = 2000,
                dictionary_bytes: int = 100_000, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality") -> QualityModel:
    """Learn from about ``per_label`` texts of each label, 1 good and 0 bad: two thirds of them
    build the dictionaries, the others fit the curve. Rows with a null text or label have no say. Without
    texts of both labels, the score of every text is the share of good ones (0.5 without any). If
    ``labelled`` is such a sample already, ``population`` holds the number of rows of each label that
    it stands for."""
    rows = (labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                            F.col(label_column).cast("int").alias("label")).where("label IN (0, 1) AND text IS NOT NULL"))
    counts = population or class_counts(rows, "label")
    sample = rows if population else per_class(rows, "label", "id", per_label, counts)
    sample = sample.toPandas().sort_values(["id", "text"]).reset_index(drop=True)
    share = (counts.get(1, 0) + 1) / (sum(counts.values()) + 2)
    fitting = sample.groupby("label").cumcount() % 3 == 2
    good, bad = (sample["text"][~fitting & (sample["label"] == label)].tolist() for label in (1, 0))
    model = QualityModel(build_dictionary(good, dictionary_bytes), build_dictionary(bad, dictionary_bytes),
                         [0.0], [share])
    held = sample[fitting]
    if held["label"].nunique() == 2:
        drawn = held["label"].value_counts()
        weight = held["label"].map(lambda label: counts[label] / sum(counts.values()) / drawn[label] * len(held))
        x = np.array([model.difference(text) for text in held["text"]])
        model.differences, model.chances = rising_curve(x, held["label"].to_numpy(float), weight.to_numpy(float))
    return model


def score_quality(docs: DataFrame, model: QualityModel, *, threshold: float = 0.3, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Per row: the id, ``score`` (0 to 1, higher for better text) and ``predicted`` (1 from
    ``threshold`` on). Whole texts are compressed; null counts as the empty text. Every row is
    kept, repeats included."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for texts in batches:
            yield pd.Series([model.score(text) for text in texts], dtype="float64")

    return (docs.select(F.col(id_column), score(text_column).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
