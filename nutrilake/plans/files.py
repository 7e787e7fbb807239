"""The weekly job over CSV files on shared storage.

``ingest_csv`` loads the CSV files of one kind into a raw table (every
header checked before the write, columns bound by name per file, values
cast to the contract with failures counted); ``run_week_from_files`` runs a
whole week from a clients CSV path and a food-log CSV path to the six layer
tables; ``load_log_folder`` cleans a whole folder of food logs into the
staging log.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrilake.operators import cleaning, contracts
from nutrilake.plans.uploads import publish_week
from nutrilake.sources import csv_files, uploads
from nutrilake.sources.layers import LayerStore

log = logging.getLogger("nutrilake")


def read_kind(spark: SparkSession, paths: str | Sequence[str], kind: str, strict: bool = True) -> DataFrame:
    """Typed rows of the CSV files of ``kind`` ('clients' or 'foodlog'), with ``source_file``."""
    contract = uploads.KIND_CONTRACTS[kind]
    text, rejected = csv_files.scan_csv(spark, paths, contract, [uploads.KIND_EXTRAS[kind]], strict=strict)
    for path, missing in rejected:
        log.warning("rejected %s: missing %s", path, ", ".join(missing))
    return contracts.cast_to_contract(text, contract)


def ingest_csv(spark: SparkSession, paths: str | Sequence[str], kind: str, table: str,
               store: LayerStore | None = None) -> DataFrame:
    """Replace raw table ``table`` with the typed rows of the CSV files; fails on a missing column."""
    store = store or LayerStore(spark)
    contract = uploads.KIND_CONTRACTS[kind]
    text, _ = csv_files.scan_csv(spark, paths, contract, [uploads.KIND_EXTRAS[kind]], strict=True)
    failures = contracts.cast_failure_counts(text, contract).filter(F.col("failures") > 0).collect()
    if failures:
        log.warning("%s: values that fail their type: %s", table, {r.column_name: r.failures for r in failures})
    return store.overwrite(contracts.cast_to_contract(text, contract), "raw", table)


def run_week_from_files(spark: SparkSession, clients_path: str | Sequence[str], log_path: str | Sequence[str],
                        store: LayerStore | None = None, processed_at: str | None = None) -> DataFrame:
    """Check both headers first, then publish the week's six tables; rows written per table."""
    store = store or LayerStore(spark)
    clients = read_kind(spark, clients_path, "clients", strict=True)
    meals = read_kind(spark, log_path, "foodlog", strict=True)
    return publish_week(store, clients, meals, processed_at)


def load_log_folder(spark: SparkSession, root: str, store: LayerStore) -> DataFrame:
    """Clean all food-log CSV files under ``root`` together into ``staging.foodlog_clean``, with their ``source_file``.

    Every file is checked before anything is written. One that lacks a required column or ends inside a
    quoted field adds no rows; ``raw.rejected_files`` lists such files with the reason.
    """
    root = root.rstrip("/")
    options = csv_files.FOLDER_OPTIONS
    text, lacking = csv_files.scan_csv(spark, root, contracts.LOG_CONTRACT, options=options)
    missing = spark.createDataFrame([(path, f"lacks {', '.join(sorted(names))}") for path, names in lacking],
                                    "file_path string, reason string")
    cut_off = csv_files.cut_off_files(spark, root, options).withColumn("reason", F.lit(csv_files.OPEN_QUOTE))

    def under_root(path: str) -> F.Column:
        return F.substring_index(F.col(path), f"{root.split(':', 1)[-1].lstrip('/')}/", -1)

    reasons = missing.unionByName(cut_off).groupBy("file_path").agg(F.max("reason").alias("reason"))
    rejected = store.overwrite(reasons.select(under_root("file_path").alias("source_file"), "reason"), "raw", "rejected_files")
    log.warning("food logs rejected: %d, listed in raw.rejected_files", rejected.count())
    accepted = text.withColumn("source_file", under_root("source_file")).join(rejected, "source_file", "left_anti")
    clean = cleaning.clean_log(contracts.cast_to_contract(accepted, contracts.LOG_CONTRACT))
    return store.overwrite(clean.select("source_file", *cleaning.CLEAN_LOG_COLUMNS), "staging", "foodlog_clean")
