"""The weekly job on the client export and the food log.

raw clients ──► clean_clients ─┐
                               ├─► weekly_report ──► compliance_summary
raw log ─────► clean_log ──────┘

Each builder returns a lazy DataFrame; the ``publish_*`` functions write a
layer table (replacing it), log the figures of the step and return the
stored table, so later steps read what was written instead of
recomputing the log.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from nutrilake.operators import cleaning
from nutrilake.sources.layers import LayerStore

log = logging.getLogger("nutrilake")


def clean_member_profiles(raw_clients: DataFrame) -> DataFrame:
    """Staging client rows in the contract's column order."""
    return cleaning.clean_clients(raw_clients).select(*cleaning.CLEAN_CLIENT_COLUMNS)


def clean_meal_entries(raw_log: DataFrame) -> DataFrame:
    """Staging log rows in the contract's column order."""
    return cleaning.clean_log(raw_log).select(*cleaning.CLEAN_LOG_COLUMNS)


def publish_clients(store: LayerStore, raw_clients: DataFrame, clean: DataFrame,
                    name: str = "clients_clean") -> DataFrame:
    """Write the staging client table, logging imputation counts and ranges."""
    obs = Observation("clients_clean")
    observed = clean.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.min("daily_calorie_target").alias("min_target"),
        F.max("daily_calorie_target").alias("max_target"),
        F.min("join_date").alias("min_join_date"),
        F.max("join_date").alias("max_join_date"),
    )
    stored = store.overwrite(observed, "staging", name)
    raw_counts = raw_clients.agg(F.count_if(F.col("height_cm").isNull()).alias("heights_missing"),
                                 F.count("height_cm").alias("heights_present"),
                                 F.count_if(F.col("activity_level").isNull()).alias("activity_filled")).first()
    clean_heights = stored.agg(F.count("height_cm")).first()[0]
    log.info("staging.%s written: %s; heights imputed %d of %d missing; activity levels filled %d",
             name, obs.get, clean_heights - raw_counts.heights_present, raw_counts.heights_missing,
             raw_counts.activity_filled)
    return stored


def publish_log(store: LayerStore, clean: DataFrame, raw_rows: int | None = None,
                name: str = "foodlog_clean") -> DataFrame:
    """Write the staging log table, logging repeat and repair counts."""
    obs = Observation("foodlog_clean")
    observed = clean.observe(
        obs,
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("macro_mismatch")).alias("repaired"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
    )
    stored = store.overwrite(observed, "staging", name)
    m = dict(obs.get)
    if m["rows"]:
        m["repaired_pct"] = round(100.0 * m["repaired"] / m["rows"], 1)
    if raw_rows:
        m.update(repeats_removed=raw_rows - m["rows"],
                 repeats_removed_pct=round(100.0 * (raw_rows - m["rows"]) / raw_rows, 1))
    log.info("staging.%s written: %s", name, m)
    return stored


def publish_report(store: LayerStore, report: DataFrame, name: str = "weekly_nutrition") -> DataFrame:
    """Write the analytics report sorted by user_id (nulls last)."""
    return store.overwrite(report, "analytics", name, sort_by=["user_id"])


def publish_summary(store: LayerStore, summary: DataFrame, by: str = "goal",
                    name: str = "company_insights") -> DataFrame:
    """Write an analytics summary sorted by its group column (nulls last)."""
    return store.overwrite(summary, "analytics", name, sort_by=[by])
