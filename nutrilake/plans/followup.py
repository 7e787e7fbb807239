"""Jobs that compare a client's weeks: macro gaps, falling attention and late entries.

All start from the weekly reports of every uploaded week.  A client who is
listed more than once in a week counts with the last line that arrived.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutrilake.operators import cleaning, reports, targets
from nutrilake.plans.uploads import WEEK, UploadBatch, reports_by_week
from nutrilake.sources.layers import LayerStore
from nutrilake.sources.partitions import PartitionStore

log = logging.getLogger("nutrilake")

ARRIVAL = ("received_at", "source_file", "line_no")
COMPARED = {"weekly_calories": "calories", "days_logged": "days", "goal_status": "status"}


def last_lines(report: DataFrame) -> DataFrame:
    """Per client and week the report row of the client's last line by arrival, file name and line."""
    rows = [c for c in report.columns if c not in (*WEEK, "user_id")]
    return (report.groupBy("user_id", *WEEK).agg(F.max_by(F.struct(*rows), F.struct(*ARRIVAL)).alias("_r"))
                  .select("user_id", *WEEK, "_r.*"))


def macro_target_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per client and week: grams of each macronutrient eaten, meant for the client's goal, and the gap."""
    report = last_lines(reports_by_week(UploadBatch(spark, folder), carry=ARRIVAL))
    names = ("protein", "carbs", "fat")
    meant = targets.macro_targets(F.col("weekly_calorie_target"), F.col("goal"), cleaning.ATWATER)
    eaten = [f"weekly_{name}_g" for name in names]
    return report.select(
        "user_id", "week_start", "goal", *eaten,
        *[grams.alias(f"{name}_target_g") for name, grams in zip(names, meant)],
        *[(F.col(c) - grams).alias(f"{name}_gap_g") for name, c, grams in zip(names, eaten, meant)])


def logging_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    """Clients whose logged days fell in every week up to the latest one: since when, and by how much.

    A week is a fall if the client logged fewer days than in a report seven
    days earlier.  All weeks after a client's last week that was no fall are
    falls in a row, so that week is where the decline started.
    """
    batch = UploadBatch(spark, folder)
    latest = batch.clients.agg(F.max("week_start")).first()[0]
    weeks = (reports_by_week(batch).groupBy("user_id", "week_start")
             .agg(F.max(F.coalesce("days_logged", F.lit(0))).alias("days")))
    w = Window.partitionBy("user_id").orderBy("week_start")
    falls = (F.lag("week_start").over(w) == F.date_sub("week_start", 7)) & (F.col("days") < F.lag("days").over(w))
    steady = F.when(~F.coalesce("falls", F.lit(False)), F.col("week_start"))
    out = weeks.withColumn("falls", falls).groupBy("user_id").agg(
        F.max("week_start").alias("last_week"), F.max(steady).alias("since_week"),
        F.max_by("days", steady).alias("days_before"), F.max_by("days", "week_start").alias("days_now"))
    return (out.filter((F.col("last_week") == F.lit(latest).cast("date")) & (F.col("since_week") < F.col("last_week")))
               .select("user_id", (F.date_diff("last_week", "since_week") / 7).cast("bigint").alias("falling_weeks"),
                       "since_week", F.col("days_before").cast("bigint"), F.col("days_now").cast("bigint")))


def restated_log(clean: DataFrame) -> DataFrame:
    """Cleaned entries counted in the week, Monday to Sunday, of their date; without a date, in their file's."""
    monday = F.next_day(F.date_sub("date", 7), "Mon")
    return clean.withColumn("week_start", F.coalesce(monday, F.col("week_start")))


class WeeklyReports:
    """The stored reports of all uploaded weeks, one partition per week, of which single weeks can be replaced."""

    def __init__(self, store: LayerStore, report: DataFrame):
        schemas = {"reports": report.schema}
        self.tables = PartitionStore(store.spark, f"{store.root}/weekly-reports", {"week_start": "date"}, schemas)

    def read(self, weeks: list[str] | None = None) -> DataFrame:
        return self.tables.read("reports", weeks)

    def replace(self, report: DataFrame, weeks: DataFrame) -> None:
        """Make ``report`` the rows of ``weeks``; all other weeks stay as they are."""
        self.tables.change(self.tables.next_change(), "reports", report, weeks)


def correct_reports(spark: SparkSession, folder: str) -> tuple[WeeklyReports, DataFrame]:
    """Store every week's report from its own files, then correct it for entries that came with another week's.

    The log is cleaned once. Only clients with an entry dated outside its file's week are
    reported anew, in the weeks that such an entry leaves or joins, and only those weeks are
    stored again. Returns the stored reports and, per client and week whose result changed, both results.
    """
    batch, store, stamp = UploadBatch(spark, folder), LayerStore.of(spark, folder), reports.batch_stamp()
    pair = ["user_id", *WEEK]
    clients = store.overwrite(cleaning.clean_clients(batch.clients, scope=WEEK), "staging", "clients_all_weeks")
    log_columns = [*pair, "date", "macro_mismatch", *reports.MEASURES]
    clean = store.overwrite(cleaning.clean_log(batch.log, scope=WEEK).select(*log_columns), "staging", "foodlog_all_weeks")
    report = reports.weekly_report(clients, clean, stamp, WEEK, ARRIVAL)
    stored = WeeklyReports(store, report)
    stored.replace(report, clients)

    own = restated_log(clean.withColumn("_file_week", F.col("week_start")))
    moved = own.filter(F.col("week_start") != F.col("_file_week"))
    affected = moved.select(*pair).union(moved.select("user_id", "_file_week")).distinct()
    affected = store.overwrite(clients.select(*pair).distinct().join(affected, pair, "left_semi"), "staging", "restated_clients")
    anew = store.overwrite(reports.weekly_report(clients.join(affected, pair, "left_semi"),
                                                 own.join(affected, pair, "left_semi"), stamp, WEEK, ARRIVAL),
                           "staging", "restated_reports")
    weeks = [r[0] for r in affected.select(stored.tables.key()).distinct().collect()]     # uploaded weeks at most
    before = stored.read(weeks)
    log.info("weeks corrected: %s", ", ".join(sorted(weeks)))
    if weeks:
        stored.replace(before.join(affected, pair, "left_anti").unionByName(anew), affected)
    return stored, store.overwrite(changed_results(before.join(affected, pair, "left_semi"), anew), "analytics", "restatements")


def changed_results(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per client and week whose calories, days or status differ between two reports: the values in both."""
    old, new = ([F.col(c).alias(f"{prefix}_{name}") for c, name in COMPARED.items()]
                for prefix in ("reported", "restated"))
    both = last_lines(before).select("user_id", *WEEK, *old).join(
        last_lines(after).select("user_id", *WEEK, *new), ["user_id", *WEEK])
    same = [F.col(f"reported_{name}").eqNullSafe(F.col(f"restated_{name}")) for name in COMPARED.values()]
    pairs = [f"{prefix}_{name}" for name in COMPARED.values() for prefix in ("reported", "restated")]
    return both.filter(~(same[0] & same[1] & same[2])).select("user_id", *WEEK, *pairs)


def restate_weekly_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Correct the stored weekly reports for late-synced entries; per client and week whose result changes, both results."""
    return correct_reports(spark, folder)[1]


def corrected_weekly_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The stored reports of all weeks after late-synced entries have corrected them."""
    return correct_reports(spark, folder)[0].read().select(*WEEK, *reports.REPORT_COLUMNS)
