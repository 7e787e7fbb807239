"""Named jobs over a folder holding ``member_profiles`` and ``meal_entries``.

Every function takes ``(spark, folder)`` and returns a DataFrame.  Jobs
that publish a layer table write it to the session's :class:`LayerStore`
and return the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nutrilake.operators import reports
from nutrilake.plans import weekly
from nutrilake.sources import tables
from nutrilake.sources.client_tables import ClientTables, write_client_tables
from nutrilake.sources.layers import LayerStore


def weekly_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned clients and cleaned log of ``folder`` (lazy, not written)."""
    clients = weekly.clean_member_profiles(tables.member_profiles(spark, folder))
    log = weekly.clean_meal_entries(tables.meal_entries(spark, folder))
    return clients, log


def report_of(spark: SparkSession, folder: str, processed_at: str | None = None) -> DataFrame:
    """The weekly client report of ``folder`` as a lazy plan."""
    clients, log = weekly_inputs(spark, folder)
    return reports.weekly_report(clients, log, processed_at or reports.batch_stamp())


def clean_member_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the client export and publish ``staging.clients_clean``.

    Heights are imputed by gender, activity defaults to 'moderate', the join
    date is parsed and the daily calorie target derived.
    """
    raw = tables.member_profiles(spark, folder)
    return weekly.publish_clients(LayerStore.of(spark, folder), raw, weekly.clean_member_profiles(raw))


def clean_meal_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the food log and publish ``staging.foodlog_clean``.

    Repeat submissions are dropped (lowest log id kept), energy derived
    from macronutrients, mismatched calories flagged and repaired, and the
    timestamp split into date parts.
    """
    raw = tables.meal_entries(spark, folder)
    return weekly.publish_log(LayerStore.of(spark, folder), weekly.clean_meal_entries(raw), raw_rows=raw.count())


def daily_intake_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and day: entries, flagged entries and unrounded totals."""
    _, log = weekly_inputs(spark, folder)
    return reports.daily_totals(log)


def weekly_nutrition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Publish ``analytics.weekly_nutrition``: one report row per client row."""
    return weekly.publish_report(LayerStore.of(spark, folder), report_of(spark, folder))


def report_by_client(stored: ClientTables, processed_at: str) -> DataFrame:
    """The weekly report from tables stored by client: the log of all but busy clients is not shuffled."""
    return reports.weekly_report(stored.clients, stored.log, processed_at).union(
        reports.weekly_report(stored.busy_clients, stored.busy_log, processed_at))


def weekly_report_by_client(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and store clients and log by client, and report from there.

    For logs that are read again and again, by reports with other targets or periods: each
    reads and joins the stored tables in place.
    """
    store = LayerStore.of(spark, folder)
    stored = write_client_tables(store, clean_member_profiles(spark, folder), clean_meal_entries(spark, folder))
    return report_by_client(stored, reports.batch_stamp())


def weekly_feedback_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's weekly feedback sentence with its goal status."""
    return report_of(spark, folder).select("user_id", "goal_status", "feedback_message")


def goal_compliance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report, then ``analytics.company_insights`` computed from it.

    Both tables carry the same batch stamp; the summary reads the stored
    report, so the food log is scanned once.
    """
    store = LayerStore.of(spark, folder)
    stored = weekly.publish_report(store, report_of(spark, folder))
    return weekly.publish_summary(store, reports.compliance_summary(stored, "goal"))
