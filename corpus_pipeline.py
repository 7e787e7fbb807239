"""From raw documents to packed training sequences.

Toxic documents go, one document of every near-duplicate group stays, passages that repeat across
documents are cut out, documents that hold benchmark items go, and the rest is packed. Every stage
is written as Parquet before the next one reads it, and a run that was stopped goes on at its first
unfinished stage.
"""

from __future__ import annotations

import hashlib
import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrilake.llm.decontamination import find_benchmark_items
from nutrilake.llm.packing import pack_sequences
from nutrilake.llm.queries import toxicity_model
from nutrilake.llm.simhash_dedup import group_near_duplicates
from nutrilake.llm.substring_dedup import remove_repeats
from nutrilake.llm.toxicity import without_toxic
from nutrilake.sources.layers import LayerStore, shared_root
from nutrilake.sources.runs import Run
from nutrilake.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic."""
    return without_toxic(docs, toxicity_model(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    dropped = group_near_duplicates(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; where passages repeat, the text is what is left, joined by single spaces."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    found = remove_repeats(docs.select("doc_id", "text", F.struct(*others).alias("others")))
    shorter = F.col("repeats.n_removed") > 0
    new = {"doc_id": F.col("doc_id"), "text": F.when(shorter, F.col("repeats.kept")).otherwise(F.col("text")),
           "n_chars": F.when(shorter, F.length("repeats.kept").cast("long")).otherwise(F.col("others.n_chars"))}
    return found.select([new.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    leaks = find_benchmark_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens, with its token ids."""
    return pack_sequences(docs, os.environ["TOKENIZER_DIR"], 1024)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``. The tables between them lie in the shared
    checkpoint folder, where a later session finds those of a run over the same files that was stopped."""
    docs = read_table(spark, sf_dir, "documents")
    source = hashlib.sha1("|".join([sf_dir, *sorted(docs.inputFiles())]).encode()).hexdigest()[:16]
    record = Run(LayerStore(spark, f"{shared_root(spark)}/corpus-{source}"), "stages")
    for name, stage in STAGES:
        docs = record.table("stages", name.replace(" ", "_"), partial(stage, spark, docs, sf_dir))
    record.finish()
    return docs
