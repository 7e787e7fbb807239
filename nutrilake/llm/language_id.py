"""Language identification by prediction by partial matching (PPM).

Each language has a byte context tree: for every context of up to three bytes, how often each
byte followed. A byte that was never seen after a context costs that context's escape and is then
coded in the next shorter one, down to an even chance of all 256 bytes. Statistics are frozen
after fitting, so the code length of a byte depends on its last three bytes alone, and every different
run of four bytes in a batch of texts is looked up once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrilake.llm.samples import class_counts, per_class

ORDER = 3
START = b" " * ORDER
WORDS = re.compile(r"[^\W\d_]+")
#: Bytes of text that are scored at once, to bound a worker's memory.
BLOCK_BYTES = 1 << 21


@dataclass
class ContextTrees:
    """The trees of all languages, by length of context: the runs seen (a context and the byte after it, as
    one number) with the byte's ``costs`` in bits for each language, and the contexts with their ``escapes``.
    Only what was seen is stored."""

    languages: list[str]
    runs: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def cost(self, runs: np.ndarray, order: int = ORDER) -> np.ndarray:
        """Bits of the last byte of each run after its last ``order`` bytes, in each language."""
        bits = np.zeros((len(runs), len(self.languages)), dtype=np.float32)
        left = np.arange(len(runs))
        while order >= 0 and len(left):
            run = runs[left] & ((1 << 8 * (order + 1)) - 1)
            known, at = found_in(self.runs[order], run)
            bits[left[known]] += self.costs[order][at[known]]
            left, context = left[~known], run[~known] >> 8
            known, at = found_in(self.contexts[order], context)
            bits[left[known]] += self.escapes[order][at[known]]
            order -= 1
        bits[left] += 8                                  # any of 256 bytes
        return bits

    def bits(self, texts: list[bytes]) -> np.ndarray:
        """Code length of each text in each language."""
        place, runs = pd.factorize(four_bytes(texts))
        cost = self.cost(runs)[place]
        cost[between(texts)] = 0
        starts = np.cumsum([0] + [len(text) + ORDER for text in texts[:-1]])
        return np.add.reduceat(cost, starts, axis=0, dtype=np.float64)


def found_in(known: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether and where the sorted ``known`` numbers hold each number asked for."""
    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    return known[at] == asked, at


def four_bytes(texts: list[bytes]) -> np.ndarray:
    """Every run of four bytes in the texts, each of which begins after ``START``."""
    data = np.frombuffer(b"".join(START + text for text in texts), dtype=np.uint8).astype(np.int64)
    return data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]


def between(texts: list[bytes]) -> np.ndarray:
    """Places of the runs that end in the padding between two texts and so say nothing about either."""
    ends = np.cumsum([len(text) + ORDER for text in texts[:-1]], dtype=np.int64)
    return (ends[:, None] - ORDER + np.arange(ORDER)).ravel()


def count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How often each run of four bytes occurs in the texts of a batch, by language."""
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            data = [text.encode() for text in texts]
            gram, count = np.unique(np.delete(four_bytes(data), between(data)), return_counts=True)
            yield pd.DataFrame({"lang": lang, "gram": gram, "n": count})


def context_trees(counts: pd.DataFrame) -> ContextTrees:
    """Build the trees from the counts of four-byte runs (``lang``, ``gram``, ``n``)."""
    languages = sorted(counts["lang"].unique())
    lang = np.searchsorted(languages, counts["lang"].to_numpy(dtype=object)) if languages else np.zeros(0, dtype=int)
    gram, n = counts["gram"].to_numpy(dtype=np.int64), counts["n"].to_numpy(dtype=np.float64)
    trees = ContextTrees(languages, [], [], [], [])
    for order in range(ORDER + 1 if languages else 0):
        runs, at = np.unique(gram & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
        found = np.zeros((len(runs), len(languages)))
        np.add.at(found, (at, lang), n)
        contexts, of = np.unique(runs >> 8, return_inverse=True)
        total, distinct = np.zeros((2, len(contexts), len(languages)))
        np.add.at(total, of, found)
        np.add.at(distinct, of, found > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(distinct / (total + distinct)), 0)
            cost = np.where(found > 0, -np.log2(found / (total + distinct)[of]), escape[of] + trees.cost(runs, order - 1))
        for part, new in ((trees.runs, runs), (trees.costs, cost), (trees.contexts, contexts), (trees.escapes, escape)):
            part.append(new.astype(np.float32) if new.ndim == 2 else new)
    return trees


def fit_languages(docs: DataFrame, *, per_language: int = 2000,
                  id_column: str = "doc_id", text_column: str = "text",
                  lang_column: str = "lang") -> ContextTrees:
    """Learn the context trees from about ``per_language`` whole texts of each language. Rows with
    a null text or language are left out; without any other row, no language is known."""
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.col(lang_column).alias("lang"))
            .where("text IS NOT NULL AND lang IS NOT NULL"))
    counts = (per_class(rows, "lang", "id", per_language, class_counts(rows, "lang")).select("lang", "text")
              .mapInPandas(count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    return context_trees(counts)


def identify_languages(docs: DataFrame, trees: ContextTrees, *, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """Per row: the id, ``lang_pred`` (the language with the shortest code for the whole text, the
    first by name of equals) and ``score``, its share of the likelihood. A text that is null or
    has no letter is ``und`` with score 0, and so is every text where no language was learned. Every row is
    kept, repeats included."""
    model = docs.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("lang_pred string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        trees = model.value
        names = np.array(trees.languages, dtype=object)
        for texts in batches:
            lang = np.full(len(texts), "und", dtype=object)
            score = np.zeros(len(texts))
            for places, block in blocks(texts) if len(names) else ():
                bits = trees.bits(block)
                best = bits.argmin(1)
                lang[places] = names[best]
                score[places] = 1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1)
            yield pd.DataFrame({"lang_pred": lang, "score": score})

    return docs.select(F.col(id_column), identify(text_column).alias("found")).select(id_column, "found.*")


def has_letter(text: str) -> bool:
    """Whether any character is a letter; signs such as ² and ½ are not, though they count among words."""
    return any(any(map(str.isalpha, found.group())) for found in WORDS.finditer(text))


def blocks(texts: pd.Series) -> Iterator[tuple[list[int], list[bytes]]]:
    """The texts that hold a letter, with their places, in blocks of about BLOCK_BYTES."""
    places, block, size = [], [], 0
    for place, text in enumerate(texts):
        if text and has_letter(text):
            places.append(place)
            block.append(text.encode())
            size += len(block[-1])
            if size >= BLOCK_BYTES:
                yield places, block
                places, block, size = [], [], 0
    if block:
        yield places, block
