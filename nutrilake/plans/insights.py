"""Named jobs for quality checks, insights, sketches, fault injection, serving and models.

All take ``(spark, folder)`` where ``folder`` holds ``member_profiles`` and
``meal_entries``, and return a DataFrame.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrilake.operators import cleaning, faults, insights, models, quality, reports, serving, sketches
from nutrilake.plans import jobs, weekly
from nutrilake.sources import jdbc, tables
from nutrilake.sources.layers import LayerStore

REPORT_SCHEMA = (
    "user_id string, gender string, age bigint, goal string, activity_level string, "
    "daily_calorie_target bigint, weekly_calories double, avg_daily_calories double, "
    "weekly_protein_g double, weekly_carbs_g double, weekly_fat_g double, days_logged bigint, "
    "weekly_calorie_target bigint, weekly_calorie_delta double, goal_status string, "
    "macro_protein_pct double, macro_carbs_pct double, macro_fat_pct double, "
    "data_quality_mismatch_pct double, feedback_message string, week_processed string")


# ---- quality -----------------------------------------------------------------

def column_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null count and share of each column of the raw client and log tables that has nulls."""
    return quality.null_profile(tables.member_profiles(spark, folder), "member_profiles").unionByName(
        quality.null_profile(tables.meal_entries(spark, folder), "meal_entries"))


def value_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Range of the daily target, the join date and the log date after cleaning."""
    clients, log = jobs.weekly_inputs(spark, folder)
    return quality.value_ranges(clients, log)


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Heights imputed, activity levels filled, repeats removed and rows repaired."""
    raw_c, raw_l = tables.member_profiles(spark, folder), tables.meal_entries(spark, folder)
    return quality.cleaning_audit(raw_c, weekly.clean_member_profiles(raw_c), raw_l,
                                  weekly.clean_meal_entries(raw_l))


def raw_daily_intake_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Calories per client-day of the raw log before cleaning: mean, minimum, maximum."""
    return quality.raw_daily_intake_profile(tables.meal_entries(spark, folder))


def raw_macro_mismatch_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of raw rows more than 20 kcal away from their macro energy."""
    return quality.raw_mismatch_rate(tables.meal_entries(spark, folder))


def unknown_user_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine log rows of clients without a profile; summary per unknown client."""
    rows = quality.unknown_user_rows(tables.meal_entries(spark, folder), tables.member_profiles(spark, folder))
    stored = LayerStore.of(spark, folder).overwrite(rows, "raw", "unknown_user_entries")
    return quality.unknown_user_summary(stored)


def repeat_submission_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per client: rows removed as repeats, with other ids and with changed calories."""
    return quality.repeat_submission_summary(tables.meal_entries(spark, folder))


def late_entries(spark: SparkSession, folder: str, week_start: str = "2024-01-01") -> DataFrame:
    """Log entries dated outside the upload's week."""
    return quality.late_entries(tables.meal_entries(spark, folder), week_start)


def duplicate_member_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Clients on more than one profile row and the columns that disagree."""
    return quality.duplicate_profiles(tables.member_profiles(spark, folder))


def food_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Food names that differ only in case or spacing."""
    return quality.food_name_variants(tables.meal_entries(spark, folder))


def clients_without_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Clients with a profile and no log entry."""
    return quality.clients_without_logs(tables.member_profiles(spark, folder), tables.meal_entries(spark, folder))


# ---- insights ----------------------------------------------------------------

def activity_level_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Compliance summary grouped by cleaned activity level."""
    return reports.compliance_summary(jobs.report_of(spark, folder), "activity_level")


def tenure_cohort_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Compliance by join month."""
    clients, log = jobs.weekly_inputs(spark, folder)
    report = reports.weekly_report(clients, log, reports.batch_stamp(), carry=("join_date",))
    return insights.tenure_cohort_compliance(report)


def macro_split_by_goal(spark: SparkSession, folder: str) -> DataFrame:
    """Mean macro energy split of clients per goal."""
    return insights.macro_split_by_goal(jobs.report_of(spark, folder))


def meal_type_energy_split(spark: SparkSession, folder: str) -> DataFrame:
    """Entries, energy and energy share by meal type."""
    _, log = jobs.weekly_inputs(spark, folder)
    return insights.meal_type_energy_split(log)


def weekday_intake_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean daily intake and client-days per weekday."""
    _, log = jobs.weekly_inputs(spark, folder)
    return insights.weekday_intake_profile(reports.daily_totals(log))


def hourly_logging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Entries and clients by hour of day and meal type."""
    _, log = jobs.weekly_inputs(spark, folder)
    return insights.hourly_logging_profile(log)


def top_foods_per_goal(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most logged foods of each goal."""
    _, log = jobs.weekly_inputs(spark, folder)
    return insights.top_foods_per_goal(log, tables.member_profiles(spark, folder),
                                       raw_log=tables.meal_entries(spark, folder))


def target_gap_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Per goal, the twenty clients furthest from their weekly target."""
    return insights.target_gap_leaders(jobs.report_of(spark, folder))


def intake_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """How steady each client's daily intake is."""
    _, log = jobs.weekly_inputs(spark, folder)
    return insights.intake_consistency(reports.daily_totals(log))


def food_item_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per food: entries, clients, mean energy and macros, mismatch share."""
    _, log = jobs.weekly_inputs(spark, folder)
    return insights.food_item_profile(log, tables.meal_entries(spark, folder))


# ---- sketches and samples ----------------------------------------------------

def approx_distinct_users_per_food(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct clients per food name (HyperLogLog)."""
    return sketches.approx_distinct_users_per_food(tables.meal_entries(spark, folder))


def approx_daily_intake_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of daily calories per goal."""
    _, log = jobs.weekly_inputs(spark, folder)
    goals = insights.user_goals(tables.member_profiles(spark, folder))
    return sketches.approx_daily_quantiles(reports.daily_totals(log), goals)


def approx_frequent_foods(spark: SparkSession, folder: str) -> DataFrame:
    """Foods making up at least one percent of cleaned entries."""
    _, log = jobs.weekly_inputs(spark, folder)
    return sketches.frequent_foods(log)


def stratified_member_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable ten-percent sample of clients within each goal."""
    return sketches.stratified_sample(tables.member_profiles(spark, folder))


# ---- fault injection ---------------------------------------------------------

def inject_null_values(spark: SparkSession, folder: str) -> DataFrame:
    """Dirty copy of the client table with about 2% of heights and activity levels nulled."""
    return faults.inject_nulls(tables.member_profiles(spark, folder))


def perturb_calories(spark: SparkSession, folder: str) -> DataFrame:
    """Dirty copy of the food log with about 10% of calories scaled by 0.75-1.30."""
    return faults.perturb_values(tables.meal_entries(spark, folder))


def inject_repeat_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Dirty copy of the food log with about 1% of entries repeated under new, higher ids."""
    return faults.inject_duplicates(tables.meal_entries(spark, folder))


# ---- serving -----------------------------------------------------------------

def _published_report(spark: SparkSession, folder: str) -> DataFrame:
    """The stored report of ``folder``; the weekly job runs only where there is none."""
    store = LayerStore.of(spark, folder)
    if store.exists("analytics", "weekly_nutrition"):
        return store.read("analytics", "weekly_nutrition")
    return weekly.publish_report(store, jobs.report_of(spark, folder))


def member_report_lookup(spark: SparkSession, folder: str, user_id: str = "U000000000") -> DataFrame:
    """One client's rows of the published weekly report."""
    return serving.user_report(_published_report(spark, folder), user_id)


def report_page(spark: SparkSession, folder: str, page_size: int = 100, page_offset: int = 0) -> DataFrame:
    """One page of the published weekly report in a stable order, read from the files that hold it."""
    _published_report(spark, folder)
    return serving.stored_page(LayerStore.of(spark, folder), "weekly_nutrition", page_size, page_offset)


def read_goal_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Serve the stored per-goal summary of ``folder``'s last run, ordered by goal, nulls last.

    The weekly job runs only where no summary of this folder is stored.
    """
    store = LayerStore.of(spark, folder)
    if not store.exists("analytics", "company_insights"):
        jobs.goal_compliance_summary(spark, folder)
    return serving.read_insights(store)


def export_report_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the weekly report as headed CSV files and return the rows read back."""
    store = LayerStore.of(spark, folder)
    path = f"{store.root}/exports/weekly_nutrition_csv-{uuid4().hex[:8]}"
    serving.export_csv(jobs.report_of(spark, folder), path)
    return serving.read_csv_report(spark, path, REPORT_SCHEMA)


# ---- external database -------------------------------------------------------

def write_layer_to_database(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the database's staging log table with the cleaned log; return it read back."""
    _, log = jobs.weekly_inputs(spark, folder)
    url, props = jdbc.connection(spark)
    jdbc.write_table(log, "STAGING_FOODLOG_CLEAN", url, props)
    back = spark.read.jdbc(url, "STAGING_FOODLOG_CLEAN", properties=props)
    return back.select(*[F.col(c.upper()).alias(c) for c in cleaning.CLEAN_LOG_COLUMNS]).select(
        *[F.col(c).cast(t).alias(c) for c, t in log.dtypes])


def read_layer_from_database(spark: SparkSession, folder: str, partitions: int = 8) -> DataFrame:
    """Write the cleaned client table to the database, then read it back in parallel ranges."""
    clients, _ = jobs.weekly_inputs(spark, folder)
    url, props = jdbc.connection(spark)
    jdbc.write_table(jdbc.with_range_key(clients), "STAGING_CLIENTS_CLEAN", url, props)
    back = jdbc.read_table(spark, "STAGING_CLIENTS_CLEAN", url, props, "ROW_KEY", partitions)
    return back.select(*[F.col(c.upper()).cast(t).alias(c) for c, t in clients.dtypes])


# ---- models ------------------------------------------------------------------

def atwater_factor_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Energy per gram of each macronutrient, fitted on consistent entries."""
    _, log = jobs.weekly_inputs(spark, folder)
    return models.atwater_fit(log)


def eating_pattern_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Four eating patterns by weekly macro energy shares."""
    return models.eating_patterns(jobs.report_of(spark, folder))


def mismatch_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Risk score per cleaned entry of calories disagreeing with macros."""
    _, log = jobs.weekly_inputs(spark, folder)
    return models.mismatch_risk(log)


def goal_status_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """End-of-week goal status predicted from the week's first three days and the profile."""
    clients, log = jobs.weekly_inputs(spark, folder)
    report = reports.weekly_report(clients, log, reports.batch_stamp())
    return models.status_forecast(report, log)
