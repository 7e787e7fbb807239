"""The operators of this package over the tables of a folder.

``documents`` holds the texts (``doc_id, text, lang, source``), ``labels`` marks some of them
(``doc_id, quality, toxic``), ``benchmark`` lists evaluation items (``item_id, text``),
``embeddings`` holds vectors (``vec_id, embedding``) and ``pages`` the addresses of web pages
(``page_id, url``). Tokenizer files are read from the folder in
the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrilake.llm.decontamination import find_benchmark_items
from nutrilake.llm.language_id import fit_languages, identify_languages
from nutrilake.llm.license_scan import scan_licenses
from nutrilake.llm.packing import pack_sequences
from nutrilake.llm.quality import fit_quality, score_quality
from nutrilake.llm.samples import labelled_texts
from nutrilake.llm.simhash_dedup import group_near_duplicates
from nutrilake.llm.substring_dedup import remove_repeats
from nutrilake.llm.token_counts import count_tokens
from nutrilake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from nutrilake.llm.url_filter import ALLOW, BLOCK, filter_urls
from nutrilake.llm.vector_search import nearest_vectors
from nutrilake.sources.tables import read_table

#: Which sites and sections of sites to take pages from: host, beginning of the path, verdict.
PAGE_RULES = [("org", "/", ALLOW), ("example.org", "/es/", BLOCK), ("example.org", "/en/1", BLOCK),
              ("com", "/fr/", ALLOW), ("com", "/de/", BLOCK)]


def fold(folds: int) -> Column:
    """A repeatable fold of each document, by its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def labelled_documents(spark: SparkSession, folder: str, label: str, size: int) -> tuple[DataFrame, dict[int, int]]:
    """Labelled documents to learn from, about ``size`` of each label: four folds of five, the first is held out."""
    labels = read_table(spark, folder, "labels").where(fold(5) != 0)
    return labelled_texts(read_table(spark, folder, "documents"), labels, label, size)


def toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    return fit_toxicity(*labelled_documents(spark, folder, "toxic", 6000))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 4096."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, folder, "documents"), model, 4096)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, fit_languages(docs.where(fold(3) != 1)))
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, and its toxic passages."""
    found = score_toxicity(read_table(spark, folder, "documents"), toxicity_model(spark, folder))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted", "passages")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is well written."""
    found = score_quality(read_table(spark, folder, "documents"), fit_quality(*labelled_documents(spark, folder, "quality", 2000)))
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1024 tokens."""
    placed = pack_sequences(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"], 1024)
    return placed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most four bits from one to the next."""
    groups = group_near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and their differences."""
    return find_benchmark_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence that each document states, or that a licence file above it states. The documents of
    a source lie in its folder, by language."""
    docs = read_table(spark, folder, "documents")
    place = F.concat_ws("/", F.coalesce("source", F.lit("unknown")), F.coalesce("lang", F.lit("unknown")), F.col("doc_id"))
    found = scan_licenses(docs.select(place.alias("path"), "text"))
    return found.select(F.substring_index("path", "/", -1).cast("long").alias("doc_id"), "path", "license", "score", "found_in")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 35 words that occur more than once."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), 35)
    return found.select("doc_id", "repeats.n_words", "repeats.n_removed", F.sha2("repeats.kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"), 5)


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used by its address, and the rule that says so."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return filter_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).select("page_id", "url_filter.*")
