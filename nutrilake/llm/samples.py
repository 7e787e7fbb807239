"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutrilake.llm.lineage import saved

DRAWS = 1 << 30


def class_counts(rows: DataFrame, label: str) -> dict:
    """Rows of each label."""
    return {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}


def per_class(rows: DataFrame, label: str, key: str, size: int, counts: dict) -> DataFrame:
    """About ``size`` rows of each label in ``counts``, or all where there are no more.

    A row is taken by the hash of its ``key``, so that the draw does not depend on partitions.
    """
    draw = F.pmod(F.xxhash64(key), F.lit(DRAWS))
    taken = F.lit(False)
    for value, count in counts.items():
        taken = taken | ((F.col(label) == F.lit(value)) & (draw < int(DRAWS * min(1.0, size / count))))
    return rows.where(taken)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, size: int, *, id_column: str = "doc_id",
                   text_column: str = "text") -> tuple[DataFrame, dict[int, int]]:
    """Texts of about ``size`` labelled documents of each label, and how many labels there are of each.

    Ids are drawn from ``labels`` alone and broadcast, about twice ``size`` of them, so the texts are read once
    and never shuffled; the sample is kept in the shared folder.
    """
    known = labels.select(id_column, F.col(label).cast("int").alias(label)).where(
        F.col(id_column).isNotNull() & F.col(label).isin(0, 1))
    counts = class_counts(known, label)
    drawn = per_class(known, label, id_column, size, counts)
    return saved(docs.select(id_column, text_column).join(F.broadcast(drawn), id_column)), counts
