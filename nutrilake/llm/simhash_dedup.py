"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

Two fingerprints that differ in few bits differ in very few within one of their segments. Every
distinct fingerprint is therefore looked up in one table per segment, under all values within a
small Hamming ball of its own, and whoever is found is compared in full (Norouzi et al.). Copies
share a fingerprint and are searched once.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutrilake.llm.components import connected_components
from nutrilake.llm.lineage import saved
from nutrilake.llm.simhash import simhash

BITS = 64


def segment_balls(max_bits: int, segments: int) -> list[tuple[int, int, int]]:
    """Shift, width and radius of each segment: fingerprints within ``max_bits`` of each other are
    within the radius in at least one of them."""
    radius, wider = divmod(max_bits, segments)
    balls, shift = [], 0
    for k in range(segments):
        width = BITS // segments + (k < BITS % segments)
        balls.append((shift, width, radius if k <= wider else radius - 1))
        shift += width
    return [ball for ball in balls if ball[2] >= 0]


def near_fingerprints(prints: DataFrame, max_bits: int = 4, segments: int = 3) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct long values ``fingerprint`` that differ in at most
    ``max_bits`` bits. More segments make more, smaller balls and fuller tables: 3 suit up to some
    hundred million distinct texts, 2 suit more."""
    own = F.col("fingerprint")
    postings, probes = [], []
    for k, (shift, width, radius) in enumerate(segment_balls(max_bits, segments)):
        key = F.shiftrightunsigned(own, shift).bitwiseAND(F.lit((1 << width) - 1))
        postings.append(entry(k, key))
        probes.append(larger_within(k, key, width, radius))
    table = prints.select(own.alias("b"), F.explode(F.array(*postings)).alias("at")).select("at.segment", "at.key", "b")
    search = prints.select(own.alias("a"), F.explode(F.flatten(F.array(*probes))).alias("at")).select("at.*", "a")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return (search.join(table, ["segment", "key"]).where(close & (~F.col("same") | (F.col("a") < F.col("b"))))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def entry(segment: int, key: Column, **more: Column) -> Column:
    return F.struct(F.lit(segment).alias("segment"), key.cast("long").alias("key"),
                    *[value.alias(name) for name, value in more.items()])


def larger_within(segment: int, key: Column, width: int, radius: int) -> Column:
    """Entries for ``key`` and all larger values of ``width`` bits within ``radius`` bits of it. Of
    two different values only the smaller looks for the other."""
    masks = [sum(1 << bit for bit in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
    near = F.filter(F.array(*map(F.lit, masks)), lambda mask: key.bitwiseXOR(mask) >= key)
    return F.transform(near, lambda mask: entry(segment, key.bitwiseXOR(mask), same=mask == 0))


def group_near_duplicates(docs: DataFrame, *, shingle_words: int = 4, max_bits: int = 4, segments: int = 3,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row: the id (a long), its ``fingerprint`` and ``component_id``, the smallest id that
    links of at most ``max_bits`` differing bits lead to, itself included. Texts without words have
    fingerprint 0 and are linked like any other. Rows with a null id are left out."""
    prints = saved(docs.where(F.col(id_column).isNotNull())
                   .select(F.col(id_column), simhash(F.col(text_column), shingle_words).alias("fingerprint")))
    nodes = saved(prints.groupBy("fingerprint").agg(F.min(id_column).alias("node")))
    pairs = near_fingerprints(nodes.select("fingerprint"), max_bits, segments)
    names = nodes.select(F.col("fingerprint"), F.col("node"))
    links = (pairs.join(names.withColumnsRenamed({"fingerprint": "a", "node": "first"}), "a")
             .join(names.withColumnsRenamed({"fingerprint": "b", "node": "second"}), "b")
             .select(F.col("first").alias("a"), F.col("second").alias("b")))
    groups = saved(nodes.join(connected_components(links), "node", "left")
                   .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(groups, "fingerprint").select(id_column, "fingerprint", "component_id")
