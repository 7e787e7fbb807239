"""Removal of word passages that repeat anywhere in a corpus, by seed and extend.

A passage of at least ``window`` words that occurs twice shares an anchor at the same place: the
winnowed hash of a few of its words. Documents are joined on anchors. Around an anchor that occurs
again, the match is extended both ways: first over all the words that the anchor stands for at
once, which settles the inside of every copied passage, then, where those differ, window by
window, which finds the passage's exact ends. Overlapping windows join to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrilake.llm.lineage import saved
from nutrilake.llm.word_windows import anchors, mixed, run_hashes, word_hashes

ANCHOR_WORDS = 9


def anchor_regions(text: str | None, window: int) -> tuple[np.ndarray, ...]:
    """Anchor, digest, first window, number of windows and repeats of each region: the windows in a
    row that have the same anchor. Regions with equal digests hold the same words; those that follow
    one another, as in a repeated word, are listed once."""
    words = word_hashes(text)
    anchor, place = anchors(words, window, min(ANCHOR_WORDS, window))
    first = np.flatnonzero(np.diff(place, prepend=-1))
    count = np.diff(first, append=len(place))
    if not len(first):
        return (first,) * 5
    ends = run_hashes(words, window)
    digest = mixed(ends[first] * np.uint64(3) + mixed(ends[first + count - 1] + count.astype(np.uint64)))
    new = np.flatnonzero(np.append(True, digest[1:] != digest[:-1]))
    return (anchor[first[new]].view(np.int64), digest[new].view(np.int64), first[new], count[new],
            np.diff(new, append=len(first)))


def packed(text: Column) -> Column:
    """Texts compressed for the way through a shuffle, where they take the most room."""

    @F.pandas_udf("binary")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for texts in batches:
            yield pd.Series([None if text is None else compress(text.encode()) for text in texts], dtype=object)

    return pack(text)


def unpacked(data: Column) -> Column:
    @F.pandas_udf("string")
    def unpack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([None if data is None else zstandard.decompress(data).decode() for data in texts], dtype=object)

    return unpack(data)


def never_null(docs: DataFrame, id_column: str) -> Column:
    """The id, and zero where it is null; ``unnamed`` tells such rows apart."""
    return F.coalesce(F.col(id_column), F.lit("0").try_cast(docs.schema[id_column].dataType))


def unnamed(id_column: str, text_column: str) -> Column:
    """A hash of the text where the id is null, else zero."""
    return F.when(F.col(id_column).isNull(), F.xxhash64(text_column)).otherwise(F.lit(0).cast("long"))


def repeated_windows(docs: DataFrame, window: int) -> DataFrame:
    """``id``, ``unnamed``, ``first`` and ``count`` of runs of windows whose words also start anywhere
    else in the texts of ``docs`` (``id``, ``unnamed``, ``text``); the first two stand for a text."""
    key = docs.schema["id"].dataType.simpleString()

    def list_anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchor_regions(text, window) for text in batch["text"]]
            anchor, at = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
            repeats = np.bincount(at, weights=np.concatenate([f[4] for f in found]), minlength=len(anchor))
            yield pd.DataFrame({"anchor": anchor, "n": repeats.astype(np.int64)})

    def list_regions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [anchor_regions(text, window) for text in batch["text"]]
            anchor, digest, first, count, repeats = map(np.concatenate, zip(*found))
            sizes = [len(f[0]) for f in found]
            yield pd.DataFrame({"id": batch["id"].repeat(sizes).to_numpy(), "unnamed": batch["unnamed"].repeat(sizes).to_numpy(),
                                "anchor": anchor, "digest": digest, "first": first, "count": count, "repeats": repeats})

    def list_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text, regions in zip(batch["text"], batch["regions"]):
                hashes = run_hashes(word_hashes(zstandard.decompress(text).decode()), window).view(np.int64)
                counts = np.array([r["count"] for r in regions])
                starts = np.concatenate([np.arange(r["first"], r["first"] + r["count"]) for r in regions])
                found.append((np.repeat([r["digest"] for r in regions], counts), starts, hashes[starts]))
            if found:
                yield pd.DataFrame(dict(zip(("digest", "start", "hash"), map(np.concatenate, zip(*found)))))

    texts = docs.where("text IS NOT NULL")
    shared = (texts.select("text").mapInPandas(list_anchors, "anchor long, n long")
              .groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1").select("anchor"))
    columns = f"id {key}, unnamed long, anchor long, digest long, first int, count int, repeats int"
    regions = saved(texts.mapInPandas(list_regions, columns).join(shared, "anchor", "left_semi"))
    different = saved(regions.groupBy("anchor", "digest")
                      .agg(F.sum("repeats").alias("copies"), F.min(F.struct("id", "unnamed", "first", "count")).alias("at")))
    whole = (regions.join(different.where("copies > 1").select("digest"), "digest")
             .select("id", "unnamed", "first", (F.col("count") * F.col("repeats")).alias("count")))

    # where regions with the same anchor differ, one of each is compared window by window
    contested = different.groupBy("anchor").count().where("count > 1").select("anchor")
    listed = (different.join(contested, "anchor", "left_semi").groupBy("at.id", "at.unnamed")
              .agg(F.collect_list(F.struct("digest", "at.first", "at.count")).alias("regions")))
    windows = saved(texts.select("id", "unnamed", packed(F.col("text")).alias("text")).join(listed, ["id", "unnamed"]).select("text", "regions")
                    .mapInPandas(list_windows, "digest long, start int, hash long"))
    place = F.xxhash64("digest", "start")            # a repeated row lists the same places again
    again = windows.groupBy("hash").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a != b").select("hash")
    single = different.where("copies = 1").select("digest", "at.id", "at.unnamed")
    parts = windows.join(again, "hash").join(single, "digest").select(
        "id", "unnamed", F.col("start").alias("first"), F.lit(1).alias("count"))
    return whole.union(parts)


def without_passages(text: Column, runs: Column, window: int) -> Column:
    """``n_words``, ``n_removed`` and ``kept``, the words of the ``packed`` text outside all windows in
    ``runs``, joined by one space."""

    @F.pandas_udf("n_words long, n_removed long, kept string")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, runs in batches:
            rows = []
            for text, found in zip(texts, runs):
                words = zstandard.decompress(text).split() if text else []
                total = len(words)
                if found is not None and len(found):
                    edges = np.zeros(total + 1, dtype=np.int64)
                    np.add.at(edges, [r["first"] for r in found], 1)
                    np.add.at(edges, [r["first"] + r["count"] + window - 1 for r in found], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                rows.append((total, total - len(words), b" ".join(words).decode()))
            yield pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return cut(text, runs)


def remove_repeats(docs: DataFrame, window: int = 35, *, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """``docs`` with ``repeats``: ``n_words``, ``n_removed`` and ``kept``, the words that are in no
    run of ``window`` words whose like also starts anywhere else, in the same text included.

    Words are what ASCII white space separates, taken as they are. All copies of a passage are
    removed, the first one too. A null text has no words; a text shorter than a window keeps all of
    its own. An earlier column ``repeats`` is replaced. Rows that repeat an id
    must repeat its text, except for null ids.
    """
    key, other = never_null(docs, id_column).alias("id"), unnamed(id_column, text_column).alias("unnamed")
    runs = (repeated_windows(docs.select(key, other, F.col(text_column).alias("text")), window).groupBy("id", "unnamed")
            .agg(F.collect_list(F.struct("first", "count")).alias("runs")))
    # the other columns travel as one, whatever their names are
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in (text_column, "repeats")])
    sent = docs.select(key, other, others.alias("row"), packed(F.col(text_column)).alias("text"))
    joined = sent.join(runs, ["id", "unnamed"], "left")
    return joined.select(*[unpacked(F.col("text")).alias(c) if c == text_column else F.col(f"row.`{c}`")
                           for c in docs.columns if c != "repeats"],
                         without_passages(F.col("text"), F.col("runs"), window).alias("repeats"))
