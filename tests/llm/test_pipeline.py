"""The corpus pipeline over small tables with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest

COLUMNS = ("doc_id long, text string, lang string, source string, n_chars long, score string, evidence int, repeats string, "
           "row string, id int, unnamed int")
PLAIN, RUDE = "river stone green house walk under cloud bread table morning", "vile scum trash clown loser idiot"


def sentence(draw: random.Random, words: str, count: int = 60) -> str:
    return " ".join(draw.choice(words.split()) + str(draw.randrange(50)) * (draw.random() < 0.5) for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Tables made up for the test: known toxic texts, copies, a shared passage and a leaked benchmark item."""
    root, draw = str(tmp_path_factory.mktemp("corpus")), random.Random(2)
    texts = [sentence(draw, PLAIN) for _ in range(200)] + [sentence(draw, f"{PLAIN} {RUDE} {RUDE}") for _ in range(100)]
    item, passage = sentence(draw, PLAIN, 20), sentence(draw, PLAIN, 50)
    texts += [None, None, "", "short", texts[0], texts[0], f"{sentence(draw, PLAIN)} {item}",
              f"{sentence(draw, PLAIN)} {passage}", f"{passage} {sentence(draw, PLAIN)}"]
    rows = [(i, t, "en", "web", len(t or ""), "x", 1, "y", "z", 2, 3) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{root}/documents.parquet")
    labels = [(i, 1, int(i >= 200)) for i in range(300)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_every_stage_keeps_columns_and_acts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = [{r.doc_id: r.text for r in docs.collect()}]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, folder)
        assert done.columns == docs.columns
        docs = done.checkpoint()
        assert {tuple(r)[5:] for r in docs.collect()} == {("x", 1, "y", "z", 2, 3)}
        kept.append({r.doc_id: r.text for r in docs.collect()})
    everything, harmless, different, cut, clean = kept
    assert len(set(range(200, 300)) & set(harmless)) <= 5 and len(set(range(200)) & set(harmless)) >= 195
    assert set(harmless) - set(different) >= {304, 305} & set(harmless) and 0 in different
    assert set(cut) == set(different)
    assert all(len(cut[i].split()) == 60 for i in (307, 308)) and cut[1] == everything[1]
    assert set(cut) - set(clean) == {306}
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(clean)


def test_a_stopped_run_goes_on_and_empty_tables_pass(spark, folder, tmp_path, monkeypatch):
    calls = []

    def counted(name, stage):
        def run(*arguments):
            calls.append(name)
            if calls.count("near duplicates") == 1 and name == "near duplicates":
                raise InterruptedError
            return stage(*arguments)
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*stage) for stage in corpus_pipeline.STAGES])
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, str(tmp_path))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert calls.count("toxicity") == 1 and calls.count("packing") == 1
