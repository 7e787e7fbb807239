"""Token counts, language, toxicity and quality of small texts made up for the tests."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from nutrilake.llm.language_id import START, context_trees, count_grams, fit_languages, identify_languages
from nutrilake.llm.quality import fit_quality, score_quality
from nutrilake.llm.token_counts import count_tokens
from nutrilake.llm.toxicity import fit_toxicity, maximal_segments, score_toxicity

ODD = [(1, None), (2, ""), (3, "  a\n\n  b </s> <s>"), (4, "漢字 é▁x １２"), (5, "x" * 20_000), (5, "x" * 20_000), (None, "a b")]


def test_token_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, draw = SentencePieceProcessor(model_file=model_file), random.Random(1)
    texts = [(n, "".join(draw.choices("  aehtn\n.,<>/s▁é漢²5\t_'", k=n % 60))) for n in range(10, 2000)]
    rows = spark.createDataFrame(ODD + texts, "doc_id long, text string").withColumnRenamed("text", "body")
    got = sorted(map(repr, count_tokens(rows, model_file, 100, text_column="body").collect()))
    want = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in ODD + texts]
    assert len(got) == len(want)
    assert got == sorted(f"Row(doc_id={i}, n_bytes={b}, n_tokens={n}, over_limit={n > 100})" for i, b, n in want)


def sentences(words: str, count: int, seed: int) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choices(words.split(), k=30)) for _ in range(count)]


def test_languages_of_held_out_texts(spark):
    en, de = "the house and river was with green under", "das Haus und der Fluss war mit grün unter"
    known = [(t, lang) for lang, words in (("en", en), ("de", de)) for t in sentences(words, 20, 1)]
    docs = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate([*known, (None, "en"), ("x", None)])],
                                 "doc_id long, text string, lang string")
    asked = [*((t, "en") for t in sentences(en, 9, 2)), *((t, "de") for t in sentences(de, 9, 2)),
             (None, "und"), ("", "und"), ("12 !?", "und"), ("½ ² Ⅷ ①", "und")]
    found = identify_languages(spark.createDataFrame([(i, t) for i, (t, _) in enumerate(asked)], "doc_id long, text string"),
                               fit_languages(docs)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == dict(enumerate(lang for _, lang in asked))
    assert all(0 <= r.score <= 1 for r in found)
    unknown = identify_languages(docs, fit_languages(docs.limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in unknown} == {("und", 0.0)} and len(unknown) == docs.count()


def test_code_lengths_equal_a_plain_model():
    """Every byte by the rule: its share after the longest context, or escapes down to an even chance."""
    draw = random.Random(5)
    learned = {lang: ["".join(draw.choices(letters, k=40)) for _ in range(30)] for lang, letters in (("x", "abcé "), ("y", "abd漢 "))}
    after = {lang: defaultdict(Counter) for lang in learned}
    for lang, texts in learned.items():
        for text in texts:
            data = START + text.encode()
            for i in range(3, len(data)):
                for order in range(4):
                    after[lang][data[i - order:i]][data[i]] += 1

    def bits(lang: str, context: bytes, byte: int) -> float:
        seen = after[lang].get(context)
        if seen and byte in seen:
            return -math.log2(seen[byte] / (sum(seen.values()) + len(seen)))
        escape = -math.log2(len(seen) / (sum(seen.values()) + len(seen))) if seen else 0
        return escape + (bits(lang, context[1:], byte) if context else 8)

    counts = pd.concat(count_grams(iter([pd.DataFrame([(lang, t) for lang, texts in learned.items() for t in texts],
                                                      columns=["lang", "text"])])))
    texts = [START + "".join(draw.choices("abcdeé漢 ", k=n)).encode() for n in (0, 1, 7, 60)]
    want = [[sum(bits(lang, t[i - 3:i], t[i]) for i in range(3, len(t))) for lang in ("x", "y")] for t in texts]
    assert context_trees(counts).bits([t[3:] for t in texts if len(t) > 3]) == pytest.approx(np.array(want[1:]), rel=1e-5)


def test_maximal_segments_match_their_definition():
    """Brute force: repeatedly take the best segment, then search left and right of it."""
    def split(scores, shift=0):
        best = max(((sum(scores[i:j]), -(j - i), i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)),
                   default=(0,))
        if best[0] <= 0:
            return []
        _, _, i, j = best
        return split(scores[:i], shift) + [(shift + i, shift + j - 1, best[0])] + split(scores[j:], shift + j)

    draw = random.Random(3)
    for _ in range(300):
        scores = [float(draw.choice([3.25, 5.5, 9.125] if draw.random() < 0.3 else [-1 - 1 / 1024, -2.5 - 1 / 512, -0.125]))
                  for _ in range(25)]
        assert [(a, b) for a, b, _ in maximal_segments(scores)] == [(a, b) for a, b, _ in split(scores)]


@pytest.mark.parametrize("fit,score,column", [(fit_toxicity, score_toxicity, "toxic"), (fit_quality, score_quality, "quality")])
def test_scores_of_held_out_texts(spark, fit, score, column):
    plain, other = "river stone green house walk under cloud bread", "vile scum trash clown loser idiot"
    texts = [(t, 0) for t in sentences(plain, 150, 1)] + [(t, 1) for t in sentences(plain + " " + other, 150, 2)]
    rows = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate([*texts, (None, 1), ("x", None)])],
                                 f"doc_id long, text string, {column} int")
    asked = sentences(plain, 20, 3) + sentences(plain + " " + other, 20, 4) + [None, ""]
    docs = spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = {r.doc_id: r for r in score(docs, fit(rows)).collect()}
    assert len(found) == len(asked) and all(0 <= r.score <= 1 for r in found.values())
    right = sum((found[i].score >= 0.5) == (i >= 20) for i in range(40))
    assert right >= 36
    assert score(docs, fit(rows.limit(0))).count() == len(asked)
